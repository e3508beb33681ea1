-- needs: venues_clean
-- Seat median, mode, quartiles and observed whiskers per category.
WITH q AS (SELECT category, quantile_cont(seats, 0.5)::DOUBLE AS seats_median,
                  quantile_cont(seats, 0.25)::DOUBLE AS q1, quantile_cont(seats, 0.75)::DOUBLE AS q3
           FROM venues_clean WHERE category IS NOT NULL AND seats IS NOT NULL GROUP BY category),
m AS (SELECT category, seats::DOUBLE AS seats_mode FROM (
        SELECT category, seats, row_number() OVER (PARTITION BY category ORDER BY COUNT(*) DESC, seats) AS rn
        FROM venues_clean WHERE category IS NOT NULL AND seats IS NOT NULL GROUP BY category, seats) WHERE rn = 1),
w AS (SELECT v.category, MIN(v.seats) FILTER (WHERE v.seats >= q.q1 - 1.5 * (q.q3 - q.q1))::DOUBLE AS lower_whisker,
             MAX(v.seats) FILTER (WHERE v.seats <= q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS upper_whisker
      FROM venues_clean v JOIN q USING (category) WHERE v.seats IS NOT NULL GROUP BY v.category)
SELECT c.category, q.seats_median, m.seats_mode, q.q1, q.q3, q.q3 - q.q1 AS iqr, w.lower_whisker, w.upper_whisker
FROM (SELECT DISTINCT category FROM venues_clean WHERE category IS NOT NULL) c
LEFT JOIN q USING (category) LEFT JOIN m USING (category) LEFT JOIN w USING (category)
