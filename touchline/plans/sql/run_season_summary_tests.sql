-- uses: season_summary_without_odds, dim_season
WITH summary AS (SELECT *, 0.0 AS title_probability FROM season_summary_without_odds),
tests AS (
    SELECT count(*) - count(COLUMNS(lambda name: name NOT LIKE 'cumulative_goal%')) AS "not_null:\0",
           (SELECT count(*) FROM (SELECT 1 FROM summary GROUP BY season_summary_key HAVING count(*) > 1))
               AS "unique:season_summary_key",
           (SELECT count(*) FROM (SELECT 1 FROM summary GROUP BY season_id, team_key HAVING count(*) > 1))
               AS unique_combination,
           (SELECT count(team_key) FROM summary ANTI JOIN dim_team USING (team_key)) AS "relationship:team_key",
           (SELECT count(season_id) FROM summary ANTI JOIN dim_season USING (season_id)) AS "relationship:season_id",
           count(*) FILTER (matches_played <> wins + draws + losses) AS games_add_up,
           count(*) FILTER (cumulative_points <> 3 * wins + draws) AS points_add_up,
           count(*) FILTER (least(matches_played, wins, draws, losses, cumulative_goals_scored,
                                  cumulative_goals_against, cumulative_points, points_per_game) < 0)
               AS metrics_not_negative
    FROM summary
)
SELECT 'fct_season_summary' AS relation, *, failures = 0 AS passed
FROM tests UNPIVOT (failures FOR test_name IN (*))
