-- needs: games_parsed
-- Null count and percent per parsed catalogue column that has nulls.
SELECT column_name, missing, ROUND_EVEN(100.0 * missing / n, 2)::DOUBLE AS missing_percent FROM (
  UNPIVOT (SELECT COUNT(*) AS n, COUNT(*) - COUNT(name) AS name, COUNT(*) - COUNT(platform) AS platform,
                  COUNT(*) - COUNT(year_of_release) AS year_of_release, COUNT(*) - COUNT(genre) AS genre,
                  COUNT(*) - COUNT(na_sales) AS na_sales, COUNT(*) - COUNT(eu_sales) AS eu_sales,
                  COUNT(*) - COUNT(jp_sales) AS jp_sales, COUNT(*) - COUNT(other_sales) AS other_sales,
                  COUNT(*) - COUNT(critic_score) AS critic_score, COUNT(*) - COUNT(user_score) AS user_score,
                  COUNT(*) - COUNT(rating) AS rating
           FROM games_parsed)
  ON name, platform, year_of_release, genre, na_sales, eu_sales, jp_sales, other_sales, critic_score, user_score, rating
  INTO NAME column_name VALUE missing) u
WHERE missing > 0
