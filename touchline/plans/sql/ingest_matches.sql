-- uses: match_elements
SELECT competition_id, payload_id, match_id, season_id, winner_team_id, home_team_id, away_team_id,
       match_date, matchday, status, home_score, away_score
FROM match_elements
QUALIFY rank() OVER (PARTITION BY competition_id ORDER BY fetched_at DESC, payload_id DESC) = 1
