-- uses: open_fixtures, team_goal_averages
SELECT fixture_id, season_id, team_id, opponent_team_id, is_home, COLUMNS('^avg_')
FROM open_fixtures LEFT JOIN team_goal_averages USING (season_id, team_id)
