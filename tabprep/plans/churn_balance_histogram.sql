-- needs: churn_prepare
-- Equal-width histogram of balances in 25 bins, empty bins included.
WITH r AS (SELECT MIN(balance) AS lo, MAX(balance) AS hi, (MAX(balance) - MIN(balance)) / 25 AS w
           FROM churn_prepare WHERE balance IS NOT NULL),
b AS (SELECT CASE WHEN r.w = 0 THEN 0 ELSE LEAST(FLOOR((balance - r.lo) / r.w), 24) END::INTEGER AS bin_index
      FROM churn_prepare, r WHERE balance IS NOT NULL),
g AS (SELECT i::INTEGER AS bin_index FROM r, range(0, CASE WHEN r.w = 0 THEN 1 ELSE 25 END) t(i))
SELECT g.bin_index, r.lo + g.bin_index * r.w AS bin_lo,
       CASE WHEN r.w = 0 THEN r.lo ELSE r.lo + (g.bin_index + 1) * r.w END AS bin_hi,
       (SELECT COUNT(*) FROM b WHERE b.bin_index = g.bin_index)::BIGINT AS rows
FROM g, r
