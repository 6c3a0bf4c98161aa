-- uses: backtest_predictions, result_sides
WITH wins AS (
    SELECT season_id, match_id, team_id AS winner_id, opponent_team_id AS loser_id, scored AS winner_goals,
           against AS loser_goals, if(is_home, home_win, away_win) AS win_probability
    FROM backtest_predictions JOIN result_sides USING (season_id, match_id)
    WHERE points = 3
)
SELECT season_id,
       row_number() OVER (PARTITION BY season_id ORDER BY win_probability, winner_goals - loser_goals DESC, match_id)
           AS upset_rank,
       * EXCLUDE (season_id)
FROM wins
QUALIFY upset_rank <= 3
