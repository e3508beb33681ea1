-- needs: venues_clean
-- Venue counts and shares by category, district, and category in the centre.
SELECT dimension, value, COUNT(*)::BIGINT AS venues,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY dimension) AS share
FROM (SELECT 'category' AS dimension, category AS value FROM venues_clean
      UNION ALL SELECT 'district', district FROM venues_clean
      UNION ALL SELECT 'central_category', category FROM venues_clean WHERE distance = 0) t
WHERE value IS NOT NULL GROUP BY dimension, value
