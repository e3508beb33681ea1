-- needs: venues_normalised
-- One row per (name, address): the longest category plus hours (largest id among equals), with features.
SELECT id, name, category, address, district, hours, rating, chain, seats, price, avg_bill, middle_avg_bill,
       middle_coffee_cup,
       CAST(COALESCE(contains(hours, 'ежедневно, круглосуточно'), false) AS TINYINT) AS is_24_7,
       CAST(CASE WHEN district IS NULL THEN NULL WHEN contains(district, 'центральный') THEN 0
                 WHEN contains(district, 'северо-') OR contains(district, 'юго-') THEN 2 ELSE 1 END AS TINYINT) AS distance
FROM (SELECT *, row_number() OVER (PARTITION BY name, address ORDER BY total_len DESC, id DESC) AS rn
      FROM venues_normalised) t
WHERE rn = 1
