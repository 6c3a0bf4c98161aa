-- uses: team_goal_averages
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('team_match_rows', 'unique:match_team_key',
     (SELECT count(*) FROM (SELECT 1 FROM team_match_rows GROUP BY match_team_key HAVING count(match_team_key) > 1))),
    ('team_match_rows', 'not_null:match_team_key', (SELECT count(*) - count(match_team_key) FROM team_match_rows)),
    ('team_match_rows', 'not_null:team_id', (SELECT count(*) - count(team_id) FROM team_match_rows)),
    ('team_match_rows', 'accepted:points',
     (SELECT count(DISTINCT points) FROM finished_matches WHERE points NOT IN (0, 1, 3))),
    ('team_match_rows', 'two_rows_per_fixture',
     (SELECT count(*) FROM (SELECT 1 FROM team_match_rows GROUP BY fixture_id HAVING count(*) <> 2))),
    ('team_goal_averages', 'not_null:season_id', (SELECT count(*) - count(season_id) FROM team_goal_averages)),
    ('team_goal_averages', 'not_null:team_id', (SELECT count(*) - count(team_id) FROM team_goal_averages)),
    ('team_goal_averages', 'unique_combination',
     (SELECT count(*) FROM (SELECT 1 FROM team_goal_averages GROUP BY season_id, team_id HAVING count(*) > 1)))
) AS tests (relation, test_name, failures)
