-- needs: games_clean_scores
-- First and last release year and years with a release, per platform.
SELECT platform, MIN(year_of_release)::BIGINT AS first_year, MAX(year_of_release)::BIGINT AS last_year,
       COUNT(DISTINCT year_of_release)::BIGINT AS active_years
FROM games_clean_scores WHERE platform IS NOT NULL GROUP BY platform
