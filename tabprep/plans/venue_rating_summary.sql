-- needs: venues_clean
-- Rating summary per category.
SELECT category, COUNT(rating)::BIGINT AS count, AVG(rating) AS mean, STDDEV_SAMP(rating) AS std, MIN(rating) AS min,
       quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3,
       MAX(rating) AS max, quantile_cont(rating, 0.75) - quantile_cont(rating, 0.25) AS iqr
FROM venues_clean WHERE category IS NOT NULL AND rating IS NOT NULL GROUP BY category
