-- needs: games_before_dedup
-- Every row whose (name, platform, year) occurs more than once, nulls equal.
SELECT name, platform, year_of_release, critic_score, user_score, group_rows FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY name, platform, year_of_release) AS group_rows FROM games_before_dedup) t
WHERE group_rows > 1
