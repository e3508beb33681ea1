-- needs: churn_prepare
-- Per-churn densities of age, balance, salary and score on shared fixed-width bins.
WITH long AS (
  SELECT 'age' AS feature, 2.0 AS w, CAST(churn AS INTEGER) AS churn, age::DOUBLE AS x FROM churn_prepare
  UNION ALL SELECT 'balance', 5000.0, CAST(churn AS INTEGER), balance FROM churn_prepare
  UNION ALL SELECT 'estimated_salary', 5000.0, CAST(churn AS INTEGER), estimated_salary FROM churn_prepare
  UNION ALL SELECT 'score', 10.0, CAST(churn AS INTEGER), score::DOUBLE FROM churn_prepare
), r AS (
  SELECT feature, ANY_VALUE(w) AS w, TRUNC(MIN(x)) AS lo,
         FLOOR((ROUND_EVEN(MAX(x), 0) + 1 - TRUNC(MIN(x))) / ANY_VALUE(w))::INTEGER AS nb
  FROM long WHERE x IS NOT NULL GROUP BY feature
), b AS (
  SELECT l.feature, l.churn,
         CASE WHEN l.x < r.lo OR l.x > r.lo + r.nb * r.w THEN NULL
              WHEN l.x = r.lo + r.nb * r.w THEN r.nb - 1
              ELSE FLOOR((l.x - r.lo) / r.w)::INTEGER END AS bin_index
  FROM long l JOIN r USING (feature) WHERE l.x IS NOT NULL
), c AS (SELECT feature, churn, bin_index, COUNT(*) AS rows FROM b WHERE bin_index IS NOT NULL GROUP BY ALL),
t AS (SELECT feature, churn, SUM(rows) AS inr FROM c GROUP BY ALL),
grid AS (SELECT r.feature, r.w, r.lo, gch.churn, i AS bin_index
         FROM r, (SELECT DISTINCT CAST(churn AS INTEGER) AS churn FROM churn_prepare WHERE churn IS NOT NULL) gch,
              range(0, r.nb) s(i)
         WHERE r.nb >= 1)
SELECT grid.feature, grid.churn, grid.bin_index::INTEGER AS bin_index, grid.lo + grid.bin_index * grid.w AS bin_lo,
       grid.lo + (grid.bin_index + 1) * grid.w AS bin_hi, COALESCE(c.rows, 0)::BIGINT AS rows,
       COALESCE(c.rows, 0)::DOUBLE / (t.inr * grid.w) AS density
FROM grid LEFT JOIN c ON c.feature = grid.feature AND c.churn = grid.churn AND c.bin_index = grid.bin_index
LEFT JOIN t ON t.feature = grid.feature AND t.churn = grid.churn
