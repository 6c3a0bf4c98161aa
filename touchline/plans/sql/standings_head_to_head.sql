-- uses: result_sides
WITH totals AS (
    SELECT season_id, team_id, sum(points)::BIGINT AS total_points FROM result_sides GROUP BY ALL
),
records AS (
    SELECT own.*, sum(scored - against) AS difference, sum(scored) AS goals,
           sum(if(own.total_points = other.total_points, points, 0))::BIGINT AS mini_points,
           sum(if(own.total_points = other.total_points, scored - against, 0))::BIGINT AS mini_goal_difference
    FROM result_sides AS side
    JOIN totals AS own USING (season_id, team_id)
    JOIN totals AS other ON other.season_id = side.season_id AND other.team_id = opponent_team_id
    GROUP BY ALL
)
SELECT season_id, team_id, total_points, count(*) OVER (PARTITION BY season_id, total_points) AS tied_teams,
       mini_points, mini_goal_difference,
       row_number() OVER (PARTITION BY season_id ORDER BY (total_points, difference, goals) DESC, team_id)
           AS plain_position,
       row_number() OVER (PARTITION BY season_id
                          ORDER BY (total_points, mini_points, mini_goal_difference, difference, goals) DESC, team_id
       ) AS head_to_head_position
FROM records
