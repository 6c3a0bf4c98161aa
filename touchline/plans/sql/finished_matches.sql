-- uses: team_match_rows
FROM team_match_rows WHERE status = 'FINISHED'
