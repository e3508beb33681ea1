-- needs: games_parsed
-- Rows with a name and genre but no EU or JP sales, before imputation.
SELECT name, platform, year_of_release, eu_sales, jp_sales FROM games_parsed
WHERE name IS NOT NULL AND genre IS NOT NULL AND (eu_sales IS NULL OR jp_sales IS NULL)
