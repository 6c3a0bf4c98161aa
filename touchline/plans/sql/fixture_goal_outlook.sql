-- uses: scoreline_probabilities
SELECT fixture_id, season_id,
       sum(probability) FILTER (home_goals + away_goals >= 3) AS three_plus_goals,
       sum(probability) FILTER (home_goals > 0 AND away_goals > 0) AS both_score,
       sum(probability) FILTER (away_goals = 0) AS home_clean_sheet,
       sum(probability) FILTER (home_goals = 0) AS away_clean_sheet,
       min(home_goals) FILTER (is_peak) AS likeliest_home_goals,
       min(away_goals) FILTER (is_peak) AS likeliest_away_goals,
       max(probability) AS likeliest_probability
FROM (
    SELECT *, probability >= (1 - 1e-9) * max(probability) OVER (PARTITION BY fixture_id) AS is_peak
    FROM scoreline_probabilities
)
GROUP BY ALL
