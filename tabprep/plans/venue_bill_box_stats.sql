-- needs: venues_clean
-- Box-plot statistics of the mean bill by distance, and by category in the centre.
WITH l AS (SELECT 'distance' AS scope, CAST(distance AS VARCHAR) AS value, middle_avg_bill::DOUBLE AS b FROM venues_clean
           WHERE distance IS NOT NULL AND middle_avg_bill IS NOT NULL
           UNION ALL SELECT 'central_category', category, middle_avg_bill::DOUBLE FROM venues_clean
           WHERE distance = 0 AND category IS NOT NULL AND middle_avg_bill IS NOT NULL),
q AS (SELECT scope, value, quantile_cont(b, 0.25) AS q1, quantile_cont(b, 0.5) AS median, quantile_cont(b, 0.75) AS q3
      FROM l GROUP BY ALL)
SELECT q.scope, q.value, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       MIN(l.b) FILTER (WHERE l.b >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       MAX(l.b) FILTER (WHERE l.b <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM l JOIN q USING (scope, value) GROUP BY q.scope, q.value, q.q1, q.median, q.q3
