-- needs: games_clean_scores
-- Platform with the best mean critic score, no scores counting as 0.
SELECT platform, COALESCE(AVG(critic_score), 0.0)::DOUBLE AS avg_critic_score FROM games_clean_scores
WHERE platform IS NOT NULL GROUP BY platform ORDER BY avg_critic_score DESC, platform LIMIT 1
