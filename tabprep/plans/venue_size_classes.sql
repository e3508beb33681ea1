-- needs: venues_clean
-- Size class of each venue against its category's upper seat quartile.
WITH q AS (SELECT category, quantile_cont(seats, 0.75) AS q3 FROM venues_clean
           WHERE seats IS NOT NULL AND category IS NOT NULL GROUP BY category)
SELECT v.id, v.category, v.seats::INTEGER AS seats,
       CAST(CASE WHEN v.seats IS NULL THEN NULL WHEN v.seats < 5 THEN 0 WHEN v.seats > q.q3 THEN 2 ELSE 1 END AS TINYINT) AS size_class
FROM venues_clean v LEFT JOIN q ON q.category = v.category
