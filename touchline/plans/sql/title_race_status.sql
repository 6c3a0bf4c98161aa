-- uses: validated_sides
WITH teams AS (
    SELECT season_id, team_id, coalesce(sum(points), 0)::BIGINT AS total_points,
           count(*) FILTER (status <> 'FINISHED') AS remaining, total_points + 3 * remaining AS max_points,
           avg(points) AS pace
    FROM validated_sides
    WHERE status <> 'CANCELLED'
    GROUP BY season_id, team_id
),
schedules AS (
    SELECT side.season_id, side.team_id, avg(pace) AS opponent_strength
    FROM validated_sides AS side JOIN teams ON teams.season_id = side.season_id AND teams.team_id = opponent_team_id
    WHERE status NOT IN ('FINISHED', 'CANCELLED')
    GROUP BY ALL
)
SELECT season_id, team_id, total_points, remaining, max_points,
       CASE WHEN total_points > max(max_points) OVER rivals THEN 'clinched'
            WHEN max_points < max(total_points) OVER rivals THEN 'eliminated'
            ELSE 'open' END AS race_status,
       opponent_strength
FROM teams LEFT JOIN schedules USING (season_id, team_id)
WINDOW rivals AS (PARTITION BY season_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
