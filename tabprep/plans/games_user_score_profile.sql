-- Numeric profile of the raw user-score text and its unparsable values.
WITH t AS (SELECT ltrim(user_score, ' ') AS t, TRY_CAST(ltrim(user_score, ' ') AS DOUBLE) AS v FROM games_raw),
s AS (SELECT MIN(v) AS mn, ROUND_EVEN(AVG(v), 2) AS mean_value, MAX(v) AS mx, quantile_cont(v, 0.5) AS med,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM t WHERE v IS NOT NULL AND NOT isnan(v))
SELECT mn AS min_value, mean_value, mx AS max_value, med AS median_value,
       GREATEST(mn, q1 - 1.5 * (q3 - q1)) AS left_fence, LEAST(mx, q3 + 1.5 * (q3 - q1)) AS right_fence,
       (SELECT list_sort(list(DISTINCT t)) FROM t WHERE v IS NULL AND t IS NOT NULL AND t <> '') AS unparsable_values
FROM s
