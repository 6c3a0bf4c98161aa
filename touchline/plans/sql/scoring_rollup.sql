-- uses: result_sides
SELECT CASE grouping(competition_type, competition_id, season_id)
           WHEN 0 THEN 'season' WHEN 1 THEN 'competition' WHEN 3 THEN 'type' ELSE 'all' END AS grain,
       competition_type, competition_id, season_id,
       count(DISTINCT match_id) AS matches, count(DISTINCT team_id) AS teams,
       avg(home_team_score) AS home_goals_per_match, avg(away_team_score) AS away_goals_per_match,
       avg((home_team_score > away_team_score)::INT) AS home_win_share,
       avg((home_team_score = away_team_score)::INT) AS draw_share,
       avg((home_team_score < away_team_score)::INT) AS away_win_share
FROM result_sides
GROUP BY ROLLUP (competition_type, competition_id, season_id)
HAVING matches > 0
