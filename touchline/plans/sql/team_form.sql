-- uses: result_sides
SELECT match_id, team_id, match_date, points,
       coalesce(string_agg(['L', 'D', '', 'W'][points + 1], '') OVER recent, '') AS form,
       coalesce(sum(points) OVER recent, 0)::BIGINT AS form_points,
       coalesce(sum(scored) OVER recent, 0)::BIGINT AS form_goals_scored,
       coalesce(sum(against) OVER recent, 0)::BIGINT AS form_goals_against,
       played_on - max(played_on) OVER recent AS rest_days
FROM result_sides
WINDOW recent AS (PARTITION BY team_id ORDER BY match_date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
