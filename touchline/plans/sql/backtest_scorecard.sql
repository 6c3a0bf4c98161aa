-- uses: backtest_predictions
WITH scored AS (
    SELECT *, [home_win, draw, away_win] AS chances, list_position(['home', 'draw', 'away'], outcome) AS happened
    FROM backtest_predictions
)
SELECT season_id, count(*) AS matches,
       avg((list_position(chances, list_max(chances)) = happened)::INT) AS accuracy,
       avg(list_sum([pow(chances[i] - (i = happened)::INT, 2) FOR i IN [1, 2, 3]])) AS brier_score,
       avg(-ln(greatest(chances[happened], 0.001))) AS log_loss,
       avg(abs(lambda_home - home_goals)) / 2 + avg(abs(lambda_away - away_goals)) / 2 AS goal_error
FROM scored
GROUP BY season_id
