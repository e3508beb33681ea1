-- needs: venues_normalised
-- Venue rows before and after deduplication.
SELECT b AS rows_before, a AS rows_after, b - a AS rows_removed, ROUND_EVEN(100.0 * (b - a) / b, 2)::DOUBLE AS percent_lost
FROM (SELECT (SELECT COUNT(*) FROM venues) AS b,
             (SELECT COUNT(*) FROM (SELECT DISTINCT name, address FROM venues_normalised)) AS a)
