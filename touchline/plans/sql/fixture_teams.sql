-- uses: pair_goal_rates
SELECT season_id, team_id, count(*) AS fixtures
FROM (
    SELECT fixture_id, season_id, home_team_id AS team_id FROM pair_goal_rates
    UNION
    SELECT fixture_id, season_id, away_team_id FROM pair_goal_rates
)
WHERE team_id IS NOT NULL
GROUP BY ALL
