-- uses: distinct_updates, latest_updates
SELECT match_id, update_id, lastupdated, season_id, home_team_id, away_team_id, match_date,
       home_team_score, away_team_score, status
FROM distinct_updates SEMI JOIN latest_updates USING (update_id)
