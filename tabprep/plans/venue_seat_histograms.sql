-- needs: venues_clean
-- Per category, seats in 20 equal-width bins over the category's own range.
WITH r AS (SELECT category, MIN(seats)::DOUBLE AS lo, MAX(seats)::DOUBLE AS hi, (MAX(seats) - MIN(seats))::DOUBLE / 20 AS w
           FROM venues_clean WHERE seats IS NOT NULL AND category IS NOT NULL GROUP BY category),
b AS (SELECT r.category, CASE WHEN r.w = 0 THEN 0 ELSE LEAST(FLOOR((v.seats - r.lo) / r.w), 19) END::INTEGER AS bin_index
      FROM venues_clean v JOIN r USING (category) WHERE v.seats IS NOT NULL),
g AS (SELECT r.category, i::INTEGER AS bin_index FROM r, range(0, CASE WHEN r.w = 0 THEN 1 ELSE 20 END) t(i))
SELECT g.category, g.bin_index, r.lo + g.bin_index * r.w AS bin_lo,
       CASE WHEN r.w = 0 THEN r.lo ELSE r.lo + (g.bin_index + 1) * r.w END AS bin_hi,
       (SELECT COUNT(*) FROM b WHERE b.category = g.category AND b.bin_index = g.bin_index)::BIGINT AS rows
FROM g JOIN r USING (category)
