-- needs: games_clean_scores
-- Games of 2000-2013 per user-score and critic-score band, with shares.
WITH p AS (SELECT * FROM games_clean_scores WHERE year_of_release BETWEEN 2000 AND 2013),
b AS (
  SELECT 'user' AS score_kind, CASE WHEN user_score >= 0 AND user_score < 3 THEN 'Низкая'
                                    WHEN user_score >= 3 AND user_score < 8 THEN 'Средняя'
                                    WHEN user_score >= 8 AND user_score < 11 THEN 'Высокая' END AS band FROM p
  UNION ALL
  SELECT 'critic', CASE WHEN critic_score >= 0 AND critic_score < 30 THEN 'Низкая'
                        WHEN critic_score >= 30 AND critic_score < 80 THEN 'Средняя'
                        WHEN critic_score >= 80 AND critic_score < 101 THEN 'Высокая' END FROM p)
SELECT score_kind, band, COUNT(*)::BIGINT AS games, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM p) AS share
FROM b GROUP BY score_kind, band
