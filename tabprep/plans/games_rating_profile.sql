-- needs: games_parsed
-- Rating codes of the parsed catalogue with rows and percent, null included.
SELECT rating AS value, COUNT(*)::BIGINT AS rows, ROUND_EVEN(100.0 * COUNT(*) / (SELECT COUNT(*) FROM games_parsed), 2)::DOUBLE AS percent
FROM games_parsed GROUP BY rating
