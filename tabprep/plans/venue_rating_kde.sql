-- needs: venues_clean
-- Gaussian kernel density of ratings on 1000 points.
WITH s AS (SELECT COUNT(rating) AS n, STDDEV_SAMP(rating) AS sd, MIN(rating) AS mn, MAX(rating) AS mx
           FROM venues_clean WHERE rating IS NOT NULL HAVING COUNT(rating) >= 2 AND STDDEV_SAMP(rating) > 0),
g AS (SELECT n, sd * pow(n, -0.2) AS h, i AS point_index, (mn - (mx - mn) / 2) + i * (2.0 * (mx - mn) / 999) AS x
      FROM s, range(0, 1000) t(i))
SELECT CAST(g.point_index AS INTEGER) AS point_index, g.x,
       SUM(exp(-0.5 * pow((g.x - v.rating) / g.h, 2)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g, venues_clean v WHERE v.rating IS NOT NULL
GROUP BY g.point_index, g.x, g.n, g.h
