-- uses: result_sides
WITH by_season AS (
    SELECT competition_id, team_id, count(*) AS played, sum(points) AS won, sum(scored - against) AS difference,
           sum(scored) AS goals,
           row_number() OVER (PARTITION BY competition_id, season_id ORDER BY (won, difference, goals) DESC, team_id)
               AS place
    FROM result_sides
    GROUP BY competition_id, season_id, team_id
)
SELECT competition_id, team_id,
       (SELECT name FROM raw_teams WHERE id = team_id ORDER BY lastupdated DESC, name DESC LIMIT 1) AS name,
       count(*) AS seasons, sum(played)::BIGINT AS matches_played, sum(won)::BIGINT AS total_points,
       sum(difference)::BIGINT AS goal_difference, count(*) FILTER (place = 1) AS first_places,
       row_number() OVER (PARTITION BY competition_id ORDER BY (sum(won), sum(difference), sum(goals)) DESC, team_id)
           AS all_time_position
FROM by_season
GROUP BY competition_id, team_id
