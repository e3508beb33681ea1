-- needs: games_before_dedup
-- Catalogue rows before and after cleaning.
SELECT b AS rows_before, a AS rows_after, b - a AS rows_removed, ROUND_EVEN(100.0 * (b - a) / b, 2)::DOUBLE AS percent_lost
FROM (SELECT (SELECT COUNT(*) FROM games_raw) AS b,
             (SELECT COUNT(*) FROM (SELECT DISTINCT name, platform, year_of_release FROM games_before_dedup)) AS a)
