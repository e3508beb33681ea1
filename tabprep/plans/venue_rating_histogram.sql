-- needs: venues_clean
-- Equal-width histogram of ratings in 40 bins, empty bins included.
WITH r AS (SELECT MIN(rating) AS lo, MAX(rating) AS hi, (MAX(rating) - MIN(rating)) / 40 AS w
           FROM venues_clean WHERE rating IS NOT NULL),
b AS (SELECT CASE WHEN r.w = 0 THEN 0 ELSE LEAST(FLOOR((rating - r.lo) / r.w), 39) END::INTEGER AS bin_index
      FROM venues_clean, r WHERE rating IS NOT NULL),
g AS (SELECT i::INTEGER AS bin_index FROM r, range(0, CASE WHEN r.w = 0 THEN 1 ELSE 40 END) t(i))
SELECT g.bin_index, r.lo + g.bin_index * r.w AS bin_lo,
       CASE WHEN r.w = 0 THEN r.lo ELSE r.lo + (g.bin_index + 1) * r.w END AS bin_hi,
       (SELECT COUNT(*) FROM b WHERE b.bin_index = g.bin_index)::BIGINT AS rows
FROM g, r
