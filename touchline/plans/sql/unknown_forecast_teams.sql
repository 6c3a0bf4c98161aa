-- uses: fixture_teams, season_totals
SELECT *
FROM fixture_teams ANTI JOIN season_totals USING (season_id, team_id)
WHERE season_id IN (SELECT season_id FROM season_totals)
