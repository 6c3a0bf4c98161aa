-- uses: season_totals
SELECT season_id, team_id, rule_name, matches_played, wins, draws, losses, goals_scored, goals_against, total_points
FROM (
    SELECT *, 'games_add_up' AS rule_name FROM season_totals WHERE matches_played <> wins + draws + losses
    UNION ALL
    SELECT *, 'points_add_up' FROM season_totals WHERE total_points <> 3 * wins + draws
    UNION ALL
    SELECT *, 'metrics_not_negative' FROM season_totals
    WHERE least(matches_played, wins, draws, losses, goals_scored, goals_against, total_points) < 0
)
