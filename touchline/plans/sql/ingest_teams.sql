-- uses: team_elements
SELECT competition_id, payload_id, team_id, name, coach_name, venue, founded, crest
FROM team_elements
QUALIFY rank() OVER (PARTITION BY competition_id ORDER BY fetched_at DESC, payload_id DESC) = 1
