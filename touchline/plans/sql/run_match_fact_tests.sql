-- uses: fct_matches, dim_season
WITH prediction_tests AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (prediction_date))) AS "not_null:\0",
           (SELECT count(*) FROM (SELECT 1 FROM predict_matches GROUP BY fixture_id, team_id HAVING count(*) > 1))
               AS unique_combination
    FROM predict_matches
),
fact_tests AS (
    SELECT count(*) - count(COLUMNS('^(.*_key|.*_id|match_date|is_home|status)$')) AS "not_null:\0",
           (SELECT count(*) FROM (SELECT 1 FROM fct_matches GROUP BY match_team_key HAVING count(match_team_key) > 1))
               AS "unique:match_team_key",
           (SELECT count(*) FROM (SELECT 1 FROM fct_matches GROUP BY fixture_id, team_key HAVING count(*) > 1))
               AS unique_combination,
           count(*) FILTER (team_key NOT IN (SELECT team_key FROM dim_team)) AS "relationship:team_key",
           count(*) FILTER (opponent_team_key NOT IN (SELECT team_key FROM dim_team))
               AS "relationship:opponent_team_key",
           (SELECT count(season_id) FROM fct_matches ANTI JOIN dim_season USING (season_id))
               AS "relationship:season_id",
           count(*) FILTER (team_key = opponent_team_key) AS no_self_matches
    FROM fct_matches
)
SELECT 'predict_matches' AS relation, *, failures = 0 AS passed
FROM prediction_tests UNPIVOT (failures FOR test_name IN (*))
UNION ALL
SELECT 'fct_matches', *, failures = 0
FROM fact_tests UNPIVOT (failures FOR test_name IN (*))
