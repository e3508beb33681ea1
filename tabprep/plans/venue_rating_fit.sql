-- needs: venues_clean
-- Least-squares line of rating on seats and on mean bill.
WITH l AS (SELECT 'seats' AS x_column, seats::DOUBLE AS x, rating AS y FROM venues_clean
           UNION ALL SELECT 'middle_avg_bill', middle_avg_bill::DOUBLE, rating FROM venues_clean)
SELECT x_column, COUNT(*)::BIGINT AS n,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(x) > 0 THEN REGR_SLOPE(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(x) > 0 THEN REGR_INTERCEPT(y, x) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(x) > 0 AND STDDEV_POP(y) > 0 THEN CORR(x, y) END AS r
FROM l WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x_column
