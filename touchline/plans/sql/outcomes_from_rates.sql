-- uses: pair_goal_rates
WITH grid AS (
    SELECT fixture_id, season_id, cell // 11 AS h, cell % 11 AS a,
           exp(-lambda_home - lambda_away) * pow(lambda_home, h) * pow(lambda_away, a)
           / gamma(h + 1) / gamma(a + 1) AS p
    FROM (SELECT *, unnest(range(121)) AS cell FROM pair_goal_rates WHERE lambda_home >= 0 AND lambda_away >= 0)
)
SELECT fixture_id, season_id,
       sum(p) FILTER (h > a) AS home_win, sum(p) FILTER (h = a) AS draw, sum(p) FILTER (h < a) AS away_win,
       sum(p) AS covered_mass
FROM grid
GROUP BY ALL
