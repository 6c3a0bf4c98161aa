-- uses: distinct_updates
WITH rates AS (
    SELECT fixture_id AS match_id, max(goal_rate) FILTER (is_home) AS home, max(goal_rate) FILTER (NOT is_home) AS away
    FROM goal_rates
    WHERE isfinite(goal_rate) AND goal_rate >= 0
    GROUP BY ALL
),
live AS (
    SELECT update_id, match_id, match_minute, home_team_score AS home_goals, away_team_score AS away_goals,
           home * greatest(0, 90 - match_minute) / 90 AS home_left,
           away * greatest(0, 90 - match_minute) / 90 AS away_left,
           unnest(range(121)) AS cell
    FROM distinct_updates JOIN rates USING (match_id)
    WHERE status IN ('IN_PLAY', 'PAUSED') AND home + away IS NOT NULL
      AND match_minute >= 0 AND home_team_score >= 0 AND away_team_score >= 0
),
grid AS (
    SELECT *, cell // 11 AS h, cell % 11 AS a, home_goals + h - away_goals - a AS margin,
           exp(-home_left - away_left) * pow(home_left, h) * pow(away_left, a) / gamma(h + 1) / gamma(a + 1) AS p
    FROM live
)
SELECT update_id, match_id, match_minute, home_goals, away_goals,
       sum(if(margin > 0, p, 0)) AS home_win, sum(if(margin = 0, p, 0)) AS draw, sum(if(margin < 0, p, 0)) AS away_win
FROM grid
GROUP BY ALL
