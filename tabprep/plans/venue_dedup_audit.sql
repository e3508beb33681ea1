-- needs: venues_normalised
-- Members of duplicate (name, address) groups, marked kept or removed.
SELECT id, name, address, total_len, rn = 1 AS kept FROM (
  SELECT *, row_number() OVER (PARTITION BY name, address ORDER BY total_len DESC, id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY name, address) AS n
  FROM venues_normalised) t
WHERE n > 1
