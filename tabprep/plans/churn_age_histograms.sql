-- needs: churn_prepare
-- Ages per churn group in 37 bins over the group's own range, as counts and densities.
WITH r AS (SELECT churn::INTEGER AS churn, MIN(age)::DOUBLE AS lo, (MAX(age) - MIN(age))::DOUBLE / 37 AS w, COUNT(age) AS n
           FROM churn_prepare WHERE churn IS NOT NULL AND age IS NOT NULL GROUP BY 1),
b AS (SELECT r.churn, CASE WHEN w = 0 THEN 0 ELSE LEAST(FLOOR((c.age - lo) / w), 36) END AS i, COUNT(*) AS n
      FROM churn_prepare c JOIN r ON c.churn = r.churn WHERE c.age IS NOT NULL GROUP BY 1, 2),
g AS (SELECT r.*, i FROM r, range(0, 37) t(i) WHERE w > 0 OR i = 0)
SELECT g.churn, g.i::INTEGER AS bin_index, lo + g.i * w AS bin_lo, lo + (g.i + 1) * w AS bin_hi,
       COALESCE(b.n, 0)::BIGINT AS rows, CASE WHEN w > 0 THEN COALESCE(b.n, 0) / (g.n * w) END::DOUBLE AS density
FROM g LEFT JOIN b ON g.churn = b.churn AND g.i = b.i
