-- uses: expected_goals
SELECT fixture_id, cell // 11 AS home_goals, cell % 11 AS away_goals, season_id,
       exp(-lambda_home) * pow(lambda_home, home_goals) / gamma(home_goals + 1)
       * exp(-lambda_away) * pow(lambda_away, away_goals) / gamma(away_goals + 1) AS probability
FROM (SELECT *, unnest(range(121)) AS cell FROM expected_goals)
