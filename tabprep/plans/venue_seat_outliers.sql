-- needs: venues_clean
-- Venues whose seats lie outside their category's fences.
WITH q AS (SELECT category, quantile_cont(seats, 0.25) AS q1, quantile_cont(seats, 0.75) AS q3 FROM venues_clean
           WHERE category IS NOT NULL AND seats IS NOT NULL GROUP BY category)
SELECT v.id, v.category, v.seats::INTEGER AS seats FROM venues_clean v JOIN q USING (category)
WHERE v.seats < q.q1 - 1.5 * (q.q3 - q.q1) OR v.seats > q.q3 + 1.5 * (q.q3 - q.q1)
