-- uses: fixture_teams, season_totals
WITH seasons AS (SELECT season_id AS id FROM season_totals UNION SELECT season_id FROM pair_goal_rates),
counted AS (
    SELECT id AS season_id,
           (SELECT count(*) FROM season_totals t WHERE t.season_id IS NOT DISTINCT FROM id) AS teams,
           (SELECT count(*) FROM pair_goal_rates f WHERE f.season_id IS NOT DISTINCT FROM id) AS fixtures,
           (SELECT count(*) FROM pair_goal_rates f
            WHERE f.season_id IS NOT DISTINCT FROM id
              AND (home_team_id IS NULL OR away_team_id IS NULL OR lambda_home IS NULL OR lambda_away IS NULL)
           ) AS incomplete_fixtures,
           (SELECT count(*) FROM pair_goal_rates f
            WHERE f.season_id IS NOT DISTINCT FROM id AND (lambda_home < 0 OR lambda_away < 0)) AS negative_fixtures,
           (SELECT count(*) FROM fixture_teams f ANTI JOIN season_totals USING (season_id, team_id)
            WHERE f.season_id IS NOT DISTINCT FROM id) AS unknown_teams
    FROM seasons
)
SELECT *, season_id IS NOT NULL AND teams > 0 AND fixtures > 0
          AND incomplete_fixtures + negative_fixtures + unknown_teams = 0 AS accepted
FROM counted
