-- uses: ingest_matches
SELECT match_id AS id, {id: season_id, startdate: starts_on, enddate: ends_on, winner: NULL::VARCHAR} AS season,
       {id: home_team_id} AS hometeam, {id: away_team_id} AS awayteam, match_date AS utcdate, matchday, status,
       {fulltime: {home: home_score, away: away_score}} AS score
FROM match_elements SEMI JOIN ingest_matches USING (payload_id)
