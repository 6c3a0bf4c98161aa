-- uses: backtest_grid
SELECT match_id, competition_id, season_id, lambda_home, lambda_away,
       round_even(sum(p) FILTER (h > a), 3) AS home_win,
       round_even(sum(p) FILTER (h = a), 3) AS draw,
       round_even(sum(p) FILTER (h < a), 3) AS away_win,
       home_team_score AS home_goals, away_team_score AS away_goals,
       ['away', 'draw', 'home'][2 + sign(home_team_score - away_team_score)] AS outcome
FROM backtest_grid
GROUP BY ALL
