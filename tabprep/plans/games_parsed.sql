-- The raw games catalogue with declared types: leading blanks skipped, null tokens and bad numbers null.
SELECT CASE WHEN ltrim(name, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(name, ' ') END AS name,
       CASE WHEN ltrim(platform, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(platform, ' ') END AS platform,
       CASE WHEN TRY_CAST(CASE WHEN ltrim(year_of_release, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(year_of_release, ' ') END AS DOUBLE) = floor(TRY_CAST(CASE WHEN ltrim(year_of_release, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(year_of_release, ' ') END AS DOUBLE)) THEN CAST(TRY_CAST(CASE WHEN ltrim(year_of_release, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(year_of_release, ' ') END AS DOUBLE) AS BIGINT) END AS year_of_release,
       CASE WHEN ltrim(genre, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(genre, ' ') END AS genre,
       TRY_CAST(CASE WHEN ltrim(na_sales, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(na_sales, ' ') END AS DOUBLE) AS na_sales,
       TRY_CAST(CASE WHEN ltrim(eu_sales, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(eu_sales, ' ') END AS DOUBLE) AS eu_sales,
       TRY_CAST(CASE WHEN ltrim(jp_sales, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(jp_sales, ' ') END AS DOUBLE) AS jp_sales,
       TRY_CAST(CASE WHEN ltrim(other_sales, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(other_sales, ' ') END AS DOUBLE) AS other_sales,
       CASE WHEN TRY_CAST(CASE WHEN ltrim(critic_score, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(critic_score, ' ') END AS DOUBLE) = floor(TRY_CAST(CASE WHEN ltrim(critic_score, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(critic_score, ' ') END AS DOUBLE)) THEN CAST(TRY_CAST(CASE WHEN ltrim(critic_score, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(critic_score, ' ') END AS DOUBLE) AS BIGINT) END AS critic_score,
       TRY_CAST(CASE WHEN ltrim(user_score, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(user_score, ' ') END AS DOUBLE) AS user_score,
       CASE WHEN ltrim(rating, ' ') IN ('', 'tbd', 'none', 'unknown', 'NA', 'N/A', 'NaN', 'null', 'None') THEN NULL ELSE ltrim(rating, ' ') END AS rating
FROM games_raw
