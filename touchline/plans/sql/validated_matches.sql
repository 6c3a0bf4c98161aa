-- uses: judged_match_rows
SELECT * EXCLUDE (reason) FROM judged_match_rows WHERE reason = 'accepted'
