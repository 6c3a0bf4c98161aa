-- uses: stage_matches
SELECT
    md5(coalesce(team_id::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(fixture_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS match_team_key,
    *,
    CASE WHEN status IS DISTINCT FROM 'FINISHED' THEN NULL
         ELSE [0, 1, 3][2 + sign(goals_scored - goals_against)] END AS points
FROM (
    SELECT home_team_id, away_team_id, season_id, match_id, true, match_date,
           home_team_score, away_team_score, matchday, status
    FROM stage_matches
    UNION ALL
    SELECT away_team_id, home_team_id, season_id, match_id, false, match_date,
           away_team_score, home_team_score, matchday, status
    FROM stage_matches
) AS sides (team_id, opponent_team_id, season_id, fixture_id, is_home, match_date,
            goals_scored, goals_against, matchday, status)
