-- needs: games_clean_scores
-- Mean, median, mode, max and min of the per-platform row counts.
SELECT AVG(c)::DOUBLE AS mean_count, quantile_cont(c, 0.5)::DOUBLE AS median_count,
       (SELECT c FROM (SELECT c, COUNT(*) AS k FROM (SELECT platform, COUNT(*) AS c FROM games_clean_scores GROUP BY platform) GROUP BY c) ORDER BY k DESC, c LIMIT 1)::BIGINT AS mode_count,
       MAX(c)::BIGINT AS max_count, MIN(c)::BIGINT AS min_count
FROM (SELECT platform, COUNT(*) AS c FROM games_clean_scores GROUP BY platform)
