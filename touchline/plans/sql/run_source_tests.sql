SELECT *, failures = 0 AS passed
FROM (VALUES
    ('raw_teams', 'unique:id', (SELECT count(id) FROM (SELECT id FROM raw_teams GROUP BY id HAVING count(*) > 1))),
    ('raw_teams', 'not_null:id', (SELECT count(*) - count(id) FROM raw_teams)),
    ('raw_teams', 'not_null:name', (SELECT count(*) - count(name) FROM raw_teams)),
    ('raw_matches', 'unique:id', (SELECT count(id) FROM (SELECT id FROM raw_matches GROUP BY id HAVING count(*) > 1))),
    ('raw_matches', 'not_null:id', (SELECT count(*) - count(id) FROM raw_matches)),
    ('raw_matches', 'not_null:utcdate', (SELECT count(*) - count(utcdate) FROM raw_matches)),
    ('raw_matches', 'not_null:matchday', (SELECT count(*) - count(matchday) FROM raw_matches)),
    ('raw_matches', 'accepted:status',
     (SELECT count(DISTINCT status) FROM raw_matches
      WHERE status NOT IN ('SCHEDULED', 'TIMED', 'FINISHED', 'POSTPONED', 'CANCELLED')))
) AS tests (relation, test_name, failures)
