-- needs: games_parsed
-- Catalogue rows with a name and genre, EU and JP sales imputed by (platform, year) mean, text lower-cased.
SELECT lower(g.name) AS name, g.platform, g.year_of_release, lower(g.genre) AS genre, g.na_sales,
       COALESCE(g.eu_sales, m.eu_mean, 0.0) AS eu_sales, COALESCE(g.jp_sales, m.jp_mean, 0.0) AS jp_sales,
       g.other_sales, g.critic_score, g.user_score, g.rating
FROM (SELECT * FROM games_parsed WHERE name IS NOT NULL AND genre IS NOT NULL) g
LEFT JOIN (SELECT platform, year_of_release, AVG(eu_sales) AS eu_mean, AVG(jp_sales) AS jp_mean
           FROM games_parsed WHERE name IS NOT NULL AND genre IS NOT NULL
           GROUP BY platform, year_of_release) m
  ON m.platform = g.platform AND m.year_of_release = g.year_of_release
