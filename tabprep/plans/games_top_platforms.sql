-- needs: games_clean_scores
-- The seven platforms with most releases in 2000-2013.
SELECT platform, COUNT(*)::BIGINT AS games FROM games_clean_scores
WHERE year_of_release BETWEEN 2000 AND 2013 AND platform IS NOT NULL
GROUP BY platform ORDER BY games DESC, platform LIMIT 7
