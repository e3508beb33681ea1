-- needs: venue_size_classes
-- Rounded mean of seats per category without the large venues.
SELECT category, round_even(AVG(seats), 0)::INTEGER AS typical_seats
FROM venue_size_classes WHERE category IS NOT NULL AND size_class < 2 GROUP BY category
