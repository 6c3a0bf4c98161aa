-- uses: result_sides
WITH days AS (
    SELECT season_id, DATE '2026-03-17' + unnest(range(30))::INT AS snapshot_date
    FROM (SELECT DISTINCT season_id FROM result_sides WHERE played_on BETWEEN '2026-03-17' AND '2026-04-15')
)
SELECT snapshot_date, season_id, team_id, count(*) AS matches_played, sum(points)::BIGINT AS cumulative_points,
       sum(scored)::BIGINT AS cumulative_goals_scored, sum(scored - against)::BIGINT AS cumulative_goal_difference,
       row_number() OVER (PARTITION BY snapshot_date, season_id
                          ORDER BY sum(points) DESC, sum(scored - against) DESC, sum(scored) DESC, team_id
       ) AS league_position
FROM days JOIN result_sides USING (season_id)
WHERE played_on <= snapshot_date
GROUP BY snapshot_date, season_id, team_id
