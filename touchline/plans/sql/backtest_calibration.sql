-- uses: backtest_predictions
SELECT predicted AS outcome, least(round(chance * 1000)::BIGINT // 100, 9) AS band, count(*) AS forecasts,
       count(*) FILTER (predicted = happened) AS hits, avg(chance) AS mean_probability,
       hits / forecasts AS observed_rate
FROM (
    SELECT outcome AS happened, unnest(['home', 'draw', 'away']) AS predicted,
           unnest([home_win, draw, away_win]) AS chance
    FROM backtest_predictions
)
GROUP BY predicted, band
