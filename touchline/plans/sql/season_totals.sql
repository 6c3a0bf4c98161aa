-- uses: finished_matches
WITH records AS (
    SELECT team_id, season_id, list(points) AS results, sum(goals_scored) AS scored, sum(goals_against) AS against
    FROM finished_matches
    GROUP BY ALL
)
SELECT team_id, season_id,
       len(results) AS matches_played,
       len([p FOR p IN results IF p = 3]) AS wins,
       len([p FOR p IN results IF p = 1]) AS draws,
       len([p FOR p IN results IF p = 0]) AS losses,
       scored::BIGINT AS goals_scored,
       against::BIGINT AS goals_against,
       (scored - against)::BIGINT AS goal_difference,
       list_sum(results)::BIGINT AS total_points
FROM records
