SELECT fixture_id, season_id,
       max(team_id) FILTER (is_home) AS home_team_id,
       max(team_id) FILTER (NOT is_home) AS away_team_id,
       max(goal_rate) FILTER (is_home AND isfinite(goal_rate)) AS lambda_home,
       max(goal_rate) FILTER (NOT is_home AND isfinite(goal_rate)) AS lambda_away
FROM goal_rates
GROUP BY ALL
