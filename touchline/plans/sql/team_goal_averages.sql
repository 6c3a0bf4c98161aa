-- uses: finished_matches
WITH means AS (
    SELECT team_id, season_id, is_home,
           sign(sum(goals_scored)) * ((200 * abs(sum(goals_scored)) + count(goals_scored))
               // nullif(2 * count(goals_scored), 0)) / 100 AS scored,
           sign(sum(goals_against)) * ((200 * abs(sum(goals_against)) + count(goals_against))
               // nullif(2 * count(goals_against), 0)) / 100 AS against
    FROM finished_matches
    GROUP BY ALL
)
SELECT team_id, season_id,
       max(scored) FILTER (is_home) AS avg_home_goals_scored,
       max(against) FILTER (is_home) AS avg_home_goals_against,
       max(scored) FILTER (NOT is_home) AS avg_away_goals_scored,
       max(against) FILTER (NOT is_home) AS avg_away_goals_against
FROM means
GROUP BY ALL
