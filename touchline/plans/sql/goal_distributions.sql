-- uses: predict_matches
SELECT fixture_id, is_home, goals, team_id, "lambda",
       exp(-"lambda") * pow("lambda", goals) / gamma(goals + 1) AS probability
FROM (SELECT *, unnest(range(11)) AS goals FROM predict_matches)
