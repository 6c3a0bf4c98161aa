-- uses: stage_teams, league_standings, match_features
SELECT 'stage_matches' AS relation, 'view' AS kind, 12::BIGINT AS column_count,
       count(*) AS row_count, count(DISTINCT home_team_id) AS distinct_teams
FROM stage_matches
UNION ALL SELECT 'stage_teams', 'view', 6, count(*), count(DISTINCT team_id) FROM stage_teams
UNION ALL SELECT 'team_match_rows', 'view', 12, count(*), count(DISTINCT team_id) FROM team_match_rows
UNION ALL SELECT 'team_goal_averages', 'table', 6, count(*), count(DISTINCT team_id) FROM team_goal_averages
UNION ALL SELECT 'league_standings', 'view', 11, count(*), count(DISTINCT team_id) FROM league_standings
UNION ALL SELECT 'match_features', 'view', 9, count(*), count(DISTINCT team_id) FROM match_features
