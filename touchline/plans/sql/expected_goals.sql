-- uses: screened_fixtures
SELECT fixture_id, season_id, home_team_id, away_team_id,
       round(lambda_home, 3) AS lambda_home, round(lambda_away, 3) AS lambda_away
FROM screened_fixtures
WHERE skip_reason IS NULL
