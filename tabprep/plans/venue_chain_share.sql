-- needs: venues_clean
-- Chain and independent shares overall and per category.
SELECT 'all' AS scope, NULL::VARCHAR AS category, chain, COUNT(*)::BIGINT AS venues,
       COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM venues_clean) AS share
FROM venues_clean GROUP BY chain
UNION ALL
SELECT 'category', category, chain, COUNT(*)::BIGINT,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY category)
FROM venues_clean WHERE category IS NOT NULL GROUP BY category, chain
