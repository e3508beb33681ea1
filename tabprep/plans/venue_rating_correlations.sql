-- needs: venues_clean
-- Pearson correlation of rating with each numeric venue feature.
WITH l AS (SELECT 'chain' AS feature, chain::DOUBLE AS x, rating AS y FROM venues_clean
           UNION ALL SELECT 'seats', seats::DOUBLE, rating FROM venues_clean
           UNION ALL SELECT 'middle_avg_bill', middle_avg_bill::DOUBLE, rating FROM venues_clean
           UNION ALL SELECT 'middle_coffee_cup', middle_coffee_cup::DOUBLE, rating FROM venues_clean
           UNION ALL SELECT 'is_24_7', is_24_7::DOUBLE, rating FROM venues_clean
           UNION ALL SELECT 'distance', distance::DOUBLE, rating FROM venues_clean)
SELECT feature, COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)::BIGINT AS n,
       CASE WHEN COUNT(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
                 AND STDDEV_POP(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
                 AND STDDEV_POP(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) > 0
            THEN CORR(x, y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) END AS pearson_r
FROM l GROUP BY feature
