-- uses: ingest_teams
SELECT team_id AS id, name, {name: coach_name} AS coach, venue, founded, crest FROM ingest_teams
