-- uses: result_sides, team_versions
WITH spells AS (
    SELECT team_id, valid_from AS started_at,
           lead(valid_from) OVER (PARTITION BY team_id ORDER BY valid_from) AS ended_at, coach
    FROM (FROM team_versions QUALIFY coach IS DISTINCT FROM lag(coach) OVER (PARTITION BY team_id ORDER BY valid_from))
)
SELECT spells.*, count(points) AS matches_played, count(*) FILTER (points = 3) AS wins,
       count(*) FILTER (points = 1) AS draws, count(*) FILTER (points = 0) AS losses, avg(points) AS points_per_game
FROM spells
LEFT JOIN result_sides AS side
    ON side.team_id = spells.team_id AND match_date >= started_at AND match_date < coalesce(ended_at, 'infinity')
WHERE coach IS NOT NULL
GROUP BY ALL
