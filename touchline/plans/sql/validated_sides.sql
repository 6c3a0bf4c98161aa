-- uses: validated_matches
SELECT *,
       timezone('UTC', match_date)::DATE AS played_on,
       if(is_home, home_team_id, away_team_id) AS team_id,
       if(is_home, away_team_id, home_team_id) AS opponent_team_id,
       if(is_home, home_team_score, away_team_score) AS scored,
       if(is_home, away_team_score, home_team_score) AS against,
       if(status = 'FINISHED', [0, 1, 3][2 + sign(scored - against)], NULL)::BIGINT AS points
FROM (SELECT *, unnest([true, false]) AS is_home FROM validated_matches)
