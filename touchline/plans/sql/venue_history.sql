-- uses: results
SELECT *,
       count(*) OVER at_home AS home_played,
       coalesce(sum(home_team_score) OVER at_home, 0) AS home_scored,
       coalesce(sum(away_team_score) OVER at_home, 0) AS home_conceded,
       count(*) OVER away AS away_played,
       coalesce(sum(away_team_score) OVER away, 0) AS away_scored,
       coalesce(sum(home_team_score) OVER away, 0) AS away_conceded
FROM results
WINDOW at_home AS (PARTITION BY season_id, home_team_id ORDER BY played_on RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       away AS (PARTITION BY season_id, away_team_id ORDER BY played_on RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
