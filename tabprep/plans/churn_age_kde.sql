-- needs: churn_prepare
-- Gaussian kernel density of age per churn group on 1000 points.
WITH s AS (SELECT CAST(churn AS INTEGER) AS churn, COUNT(age) AS n, STDDEV_SAMP(age) AS sd, MIN(age) AS mn, MAX(age) AS mx
           FROM churn_prepare WHERE age IS NOT NULL GROUP BY 1 HAVING COUNT(age) >= 2 AND STDDEV_SAMP(age) > 0),
g AS (SELECT churn, n, sd * pow(n, -0.2) AS h, i AS point_index,
             (mn - (mx - mn) / 2) + i * (2.0 * (mx - mn) / 999) AS x FROM s, range(0, 1000) t(i))
SELECT g.churn, CAST(g.point_index AS INTEGER) AS point_index, g.x,
       SUM(exp(-0.5 * pow((g.x - c.age) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN churn_prepare c ON CAST(c.churn AS INTEGER) = g.churn AND c.age IS NOT NULL
GROUP BY g.churn, g.point_index, g.x, g.n, g.h
