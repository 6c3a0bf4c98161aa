-- uses: loaded_matches as raw_matches, loaded_teams as raw_teams, dim_season, fct_matches, season_summary_without_odds
SELECT season_id, season_name, number_of_matches,
       (SELECT count(*) FROM fct_matches f WHERE f.season_id IS NOT DISTINCT FROM s.season_id) AS fact_rows,
       (SELECT count(win_probability) FROM fct_matches f WHERE f.season_id IS NOT DISTINCT FROM s.season_id)
           AS predicted_rows,
       if(season_id IN (SELECT season_id FROM expected_goals), 10000, 0)::BIGINT AS scenarios,
       count(team_key) AS summary_rows,
       coalesce(sum(cumulative_points), 0)::BIGINT AS summary_points,
       max(team_key) FILTER (league_position = 1) AS leader_team_key
FROM dim_season AS s LEFT JOIN season_summary_without_odds USING (season_id)
GROUP BY season_id, season_name, number_of_matches
