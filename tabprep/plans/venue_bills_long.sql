-- needs: venues_clean
-- Mean and median bill by district and by distance, long form.
WITH l AS (SELECT 'district' AS dimension, district AS value, middle_avg_bill::DOUBLE AS b FROM venues_clean
           UNION ALL SELECT 'distance', CAST(distance AS VARCHAR), middle_avg_bill::DOUBLE FROM venues_clean),
s AS (SELECT dimension, value, AVG(b) AS mean, quantile_cont(b, 0.5) AS median FROM l
      WHERE b IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT dimension, value, 'mean' AS stat, mean AS bill FROM s
UNION ALL SELECT dimension, value, 'median', median FROM s
