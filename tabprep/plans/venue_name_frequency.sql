-- needs: venues_clean
-- Mean, median, mode, max and min of the per-name row counts.
WITH c AS (SELECT name, COUNT(*) AS c FROM venues_clean GROUP BY name)
SELECT AVG(c)::DOUBLE AS mean_count, quantile_cont(c, 0.5)::DOUBLE AS median_count,
       (SELECT c FROM c GROUP BY c ORDER BY COUNT(*) DESC, c LIMIT 1)::BIGINT AS mode_count,
       MAX(c)::BIGINT AS max_count, MIN(c)::BIGINT AS min_count FROM c
