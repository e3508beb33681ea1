-- needs: games_clean_scores
-- Platform with the best mean over critic scores and tenfold user scores.
WITH s AS (SELECT platform, critic_score::DOUBLE AS score FROM games_clean_scores
           UNION ALL SELECT platform, user_score * 10 FROM games_clean_scores)
SELECT platform, COALESCE(AVG(score), 0)::DOUBLE AS avg_score, COUNT(score)::BIGINT AS scores
FROM s WHERE platform IS NOT NULL GROUP BY platform ORDER BY avg_score DESC, platform LIMIT 1
