-- uses: result_sides
WITH totals AS (
    SELECT season_id, up_to AS matchday, team_id,
           count(*) FILTER (side.matchday <= up_to) AS matches_played,
           sum(if(side.matchday <= up_to, points, 0))::BIGINT AS total_points,
           sum(if(side.matchday <= up_to, scored - against, 0))::BIGINT AS goal_difference,
           sum(if(side.matchday <= up_to, scored, 0))::BIGINT AS goals_scored
    FROM result_sides AS side JOIN (SELECT DISTINCT season_id, matchday AS up_to FROM result_sides) USING (season_id)
    GROUP BY season_id, up_to, team_id
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY season_id, matchday
                                 ORDER BY total_points DESC, goal_difference DESC, goals_scored DESC, team_id
              ) AS league_position
    FROM totals
)
SELECT *, lag(league_position) OVER (PARTITION BY season_id, team_id ORDER BY matchday) - league_position
          AS places_gained
FROM placed
