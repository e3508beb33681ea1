-- needs: games_before_dedup
-- Release key and the kept scores of the cleaned catalogue (best critic, then user score, nulls last).
SELECT name, platform, year_of_release, critic_score, user_score FROM (
  SELECT *, row_number() OVER (PARTITION BY name, platform, year_of_release
                               ORDER BY critic_score DESC NULLS LAST, user_score DESC NULLS LAST) AS rn
  FROM games_before_dedup) t
WHERE rn = 1
