-- uses: backtest_grid
SELECT cell // 11 AS home_goals, cell % 11 AS away_goals,
       count(*) FILTER (h = home_team_score AND a = away_team_score) AS observed, coalesce(sum(p), 0) AS expected
FROM range(121) AS cells (cell) LEFT JOIN backtest_grid USING (cell)
GROUP BY cell
