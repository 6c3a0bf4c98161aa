-- uses: season_totals
SELECT *, row_number() OVER best_first AS current_position
FROM season_totals
WINDOW best_first AS (PARTITION BY season_id
                      ORDER BY total_points DESC NULLS LAST, goal_difference DESC NULLS LAST,
                               goals_scored DESC NULLS LAST, team_id NULLS LAST)
