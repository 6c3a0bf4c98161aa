-- uses: result_sides
SELECT team_id AS team_a_id, opponent_team_id AS team_b_id, count(*) AS meetings,
       count(*) FILTER (scored > against) AS a_wins, count(*) FILTER (scored = against) AS draws,
       count(*) FILTER (scored < against) AS b_wins, sum(scored)::BIGINT AS a_goals, sum(against)::BIGINT AS b_goals,
       last(match_id ORDER BY match_date, match_id) AS last_match_id,
       last(CASE WHEN scored > against THEN team_id WHEN scored < against THEN opponent_team_id END
            ORDER BY match_date, match_id) AS last_winner_id
FROM result_sides
WHERE team_id < opponent_team_id
GROUP BY team_id, opponent_team_id
