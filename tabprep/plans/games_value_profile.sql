-- Every text of the raw catalogue columns with its rows and percent, and whether it is a number.
WITH t AS (SELECT * FROM (SELECT * EXCLUDE (name) FROM games_raw)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (platform, year_of_release, genre, na_sales, eu_sales, jp_sales,
                                                            other_sales, critic_score, user_score, rating))),
v AS (SELECT column_name, CASE WHEN ltrim(value) NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'None') THEN ltrim(value) END AS value
      FROM t)
SELECT column_name, value, COUNT(*)::BIGINT AS rows,
       round_even(100.0::DOUBLE * COUNT(*) / (SELECT COUNT(*) FROM games_raw), 2)::DOUBLE AS percent,
       CASE WHEN column_name NOT IN ('platform', 'genre', 'rating')
            THEN regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') END AS is_number
FROM v GROUP BY column_name, value
