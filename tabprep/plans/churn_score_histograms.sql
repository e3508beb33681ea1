-- needs: churn_prepare
-- Equal-width histogram of scores per churn group over each group's own range, 20 bins.
WITH r AS (SELECT CAST(churn AS INTEGER) AS churn, MIN(score)::DOUBLE AS lo, MAX(score)::DOUBLE AS hi,
                  (MAX(score) - MIN(score))::DOUBLE / 20 AS w
           FROM churn_prepare WHERE score IS NOT NULL GROUP BY 1),
b AS (SELECT r.churn, CASE WHEN r.w = 0 THEN 0 ELSE LEAST(FLOOR((c.score - r.lo) / r.w), 19) END::INTEGER AS bin_index
      FROM churn_prepare c JOIN r ON CAST(c.churn AS INTEGER) = r.churn WHERE c.score IS NOT NULL),
g AS (SELECT r.churn, i::INTEGER AS bin_index FROM r, range(0, CASE WHEN r.w = 0 THEN 1 ELSE 20 END) t(i))
SELECT g.churn, g.bin_index, r.lo + g.bin_index * r.w AS bin_lo,
       CASE WHEN r.w = 0 THEN r.lo ELSE r.lo + (g.bin_index + 1) * r.w END AS bin_hi,
       (SELECT COUNT(*) FROM b WHERE b.churn = g.churn AND b.bin_index = g.bin_index)::BIGINT AS rows
FROM g JOIN r USING (churn)
