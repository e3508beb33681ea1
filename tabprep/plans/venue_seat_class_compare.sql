-- needs: venue_size_classes
-- Seat median and mode over all venues and over ordinary-size venues, per category.
WITH a AS (SELECT category, quantile_cont(seats, 0.5)::DOUBLE AS seats_med_all,
                  quantile_cont(seats, 0.5) FILTER (WHERE size_class = 1)::DOUBLE AS seats_med_type1
           FROM venue_size_classes WHERE category IS NOT NULL GROUP BY category),
m AS (SELECT category, seats::DOUBLE AS seats_mode_all FROM (
        SELECT category, seats, row_number() OVER (PARTITION BY category ORDER BY COUNT(*) DESC, seats) AS rn
        FROM venue_size_classes WHERE category IS NOT NULL AND seats IS NOT NULL GROUP BY category, seats) WHERE rn = 1),
m1 AS (SELECT category, seats::DOUBLE AS seats_mode_type1 FROM (
        SELECT category, seats, row_number() OVER (PARTITION BY category ORDER BY COUNT(*) DESC, seats) AS rn
        FROM venue_size_classes WHERE category IS NOT NULL AND size_class = 1 GROUP BY category, seats) WHERE rn = 1)
SELECT a.category, a.seats_med_all, m.seats_mode_all, a.seats_med_type1, m1.seats_mode_type1
FROM a LEFT JOIN m USING (category) LEFT JOIN m1 USING (category)
