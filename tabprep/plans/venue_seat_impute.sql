-- needs: venues_clean
-- Missing seats filled with the rounded (category, district) median, else 0.
WITH g AS (SELECT category, district, ROUND_EVEN(quantile_cont(seats, 0.5), 0) AS med FROM venues_clean
           WHERE seats IS NOT NULL AND category IS NOT NULL AND district IS NOT NULL GROUP BY ALL)
SELECT v.id, COALESCE(v.seats, g.med, 0)::INTEGER AS seats_filled, v.seats IS NULL AS imputed
FROM venues_clean v LEFT JOIN g ON g.category = v.category AND g.district = v.district
