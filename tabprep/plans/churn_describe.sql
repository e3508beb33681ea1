-- needs: churn_prepare
-- Summary statistics of the numeric client columns.
SELECT column_name, COUNT(v)::BIGINT AS count, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, MAX(v) AS max,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM (
  SELECT 'score' AS column_name, score::DOUBLE AS v FROM churn_prepare
  UNION ALL SELECT 'age', age::DOUBLE FROM churn_prepare
  UNION ALL SELECT 'balance', balance FROM churn_prepare
  UNION ALL SELECT 'estimated_salary', estimated_salary FROM churn_prepare
  UNION ALL SELECT 'objects', objects::DOUBLE FROM churn_prepare
  UNION ALL SELECT 'products', products::DOUBLE FROM churn_prepare
) t
WHERE v IS NOT NULL
GROUP BY column_name
