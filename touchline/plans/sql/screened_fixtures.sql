-- uses: match_features
WITH fixtures AS (
    SELECT fixture_id, count(*) AS feature_rows,
           any_value(side) FILTER (is_home) AS home, any_value(side) FILTER (NOT is_home) AS away
    FROM match_features AS side
    WHERE fixture_id IS NOT NULL
    GROUP BY fixture_id
)
SELECT fixture_id, feature_rows, home.season_id, home.team_id AS home_team_id, away.team_id AS away_team_id,
       (home.avg_home_goals_scored + away.avg_away_goals_against) / 2 AS lambda_home,
       (away.avg_away_goals_scored + home.avg_home_goals_against) / 2 AS lambda_away,
       CASE WHEN feature_rows <> 2 THEN 'row_count'
            WHEN home IS NULL OR away IS NULL THEN 'missing_side'
            WHEN lambda_home + lambda_away IS NULL THEN 'missing_statistics'
            WHEN least(lambda_home, lambda_away) < 0 THEN 'invalid_lambda' END AS skip_reason
FROM fixtures
