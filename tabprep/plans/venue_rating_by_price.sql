-- needs: venues_clean
-- Mean rating and count per price class in price order, unknown last.
SELECT COALESCE(price, 'не указано') AS price_label,
       CAST(CASE COALESCE(price, 'не указано') WHEN 'низкие' THEN 1 WHEN 'средние' THEN 2 WHEN 'выше среднего' THEN 3
            WHEN 'высокие' THEN 4 WHEN 'не указано' THEN 5 ELSE 6 END AS INTEGER) AS ordinal,
       COUNT(*)::BIGINT AS venues, AVG(rating) AS mean_rating
FROM venues_clean GROUP BY 1
