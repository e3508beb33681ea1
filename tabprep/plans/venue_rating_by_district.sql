-- needs: venues_clean
-- Mean rating and count per district, best first, unknown last.
SELECT district_label, venues, mean_rating,
       CAST(row_number() OVER (ORDER BY district_label = 'не указано', mean_rating DESC NULLS LAST, district_label) AS INTEGER) AS ordinal
FROM (SELECT COALESCE(district, 'не указано') AS district_label, COUNT(*)::BIGINT AS venues, AVG(rating) AS mean_rating
      FROM venues_clean GROUP BY 1) t
