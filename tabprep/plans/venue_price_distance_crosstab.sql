-- needs: venues_clean
-- Share of each price class among priced venues per distance class.
SELECT CAST(distance AS TINYINT) AS distance,
       COUNT(*) FILTER (WHERE price = 'низкие')::DOUBLE / COUNT(*) AS low,
       COUNT(*) FILTER (WHERE price = 'средние')::DOUBLE / COUNT(*) AS medium,
       COUNT(*) FILTER (WHERE price = 'выше среднего')::DOUBLE / COUNT(*) AS above_medium,
       COUNT(*) FILTER (WHERE price = 'высокие')::DOUBLE / COUNT(*) AS high,
       COUNT(*) FILTER (WHERE price NOT IN ('низкие', 'средние', 'выше среднего', 'высокие'))::DOUBLE / COUNT(*) AS other
FROM venues_clean WHERE price IS NOT NULL AND distance IS NOT NULL GROUP BY distance
