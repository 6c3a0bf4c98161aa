-- uses: league_standings, expected_goals, dim_team
SELECT md5(concat_ws('-', season_id, team_key, '2026-04-15')) AS season_summary_key, team_key, season_id,
       matches_played, wins, draws, losses,
       COLUMNS('^(goals_scored|goals_against|goal_difference)$') AS "cumulative_\1",
       current_position AS league_position, total_points AS cumulative_points,
       coalesce((200 * total_points + matches_played) // (2 * matches_played), 0) / 100 AS points_per_game,
       DATE '2026-04-15' AS snapshot_date
FROM league_standings SEMI JOIN expected_goals USING (season_id) JOIN dim_team USING (team_id)
