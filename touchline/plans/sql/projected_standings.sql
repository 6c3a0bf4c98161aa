-- uses: league_standings, predict_matches
WITH projected AS (
    SELECT season_id, team_id, total_points, current_position, count(fixture_id) AS predicted_matches,
           coalesce(sum(round(1000 * (3 * win_probability + draw_probability))), 0) AS gain
    FROM league_standings LEFT JOIN predict_matches USING (season_id, team_id)
    WHERE team_id IS NOT NULL AND season_id IN (SELECT season_id FROM predict_matches)
    GROUP BY ALL
)
SELECT * EXCLUDE (gain), (1000 * coalesce(total_points, 0) + gain) / 1000 AS projected_points,
       row_number() OVER (PARTITION BY season_id ORDER BY projected_points DESC, current_position) AS projected_position
FROM projected
