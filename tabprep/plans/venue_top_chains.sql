-- needs: venues_clean
-- The 15 chains with most outlets by (name, category).
WITH g AS (SELECT name, category, COUNT(*)::BIGINT AS outlets, AVG(rating) AS avg_rating,
                  quantile_cont(rating, 0.5) AS median_rating, AVG(middle_avg_bill) AS avg_bill_mean
           FROM venues_clean WHERE chain = 1 AND name IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
p AS (SELECT name, category, price FROM (
        SELECT name, category, price, row_number() OVER (PARTITION BY name, category ORDER BY COUNT(*) DESC, price) AS rn
        FROM venues_clean WHERE chain = 1 AND price IS NOT NULL GROUP BY name, category, price) WHERE rn = 1)
SELECT g.name, g.category, g.outlets, g.avg_rating, g.median_rating, COALESCE(p.price, 'нет данных') AS modal_price,
       g.avg_bill_mean
FROM g LEFT JOIN p USING (name, category)
ORDER BY outlets DESC, name, category LIMIT 15
