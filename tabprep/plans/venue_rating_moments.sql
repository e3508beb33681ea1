-- needs: venues_clean
-- Bias-corrected skewness and excess kurtosis of ratings.
WITH s AS (SELECT COUNT(rating) AS n, AVG(rating) AS m FROM venues_clean WHERE rating IS NOT NULL),
c AS (SELECT s.n, AVG(pow(rating - s.m, 2)) AS m2, AVG(pow(rating - s.m, 3)) AS m3, AVG(pow(rating - s.m, 4)) AS m4
      FROM venues_clean, s WHERE rating IS NOT NULL GROUP BY s.n)
SELECT n::BIGINT AS n,
       CASE WHEN n > 2 AND m2 > 0 THEN m3 / pow(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skewness,
       CASE WHEN n > 3 AND m2 > 0 THEN ((n + 1) * (m4 / pow(m2, 2) - 3) + 6) * (n - 1) / ((n - 2.0) * (n - 3)) END AS kurtosis
FROM c
