-- uses: dim_team, dim_season
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('dim_team', 'unique:team_key',
     (SELECT count(*) FROM (SELECT 1 FROM dim_team GROUP BY team_key HAVING count(team_key) > 1))),
    ('dim_team', 'not_null:team_key', (SELECT count(*) - count(team_key) FROM dim_team)),
    ('dim_team', 'not_null:team_id', (SELECT count(*) - count(team_id) FROM dim_team)),
    ('dim_season', 'unique:season_id',
     (SELECT count(*) FROM (SELECT 1 FROM dim_season GROUP BY season_id HAVING count(season_id) > 1))),
    ('dim_season', 'not_null:start_date', (SELECT count(*) - count(start_date) FROM dim_season)),
    ('dim_season', 'not_null:end_date', (SELECT count(*) - count(end_date) FROM dim_season)),
    ('dim_season', 'valid_dates', (SELECT count(*) FROM dim_season WHERE start_date >= end_date))
) AS tests (relation, test_name, failures)
