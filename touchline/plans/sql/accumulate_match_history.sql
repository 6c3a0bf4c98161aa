-- uses: match_elements
SELECT match_id, payload_id, season_id, match_date, status, home_team_score, away_team_score,
       min(fetched_at) OVER (PARTITION BY match_id) AS first_seen_at,
       max(fetched_at) OVER (PARTITION BY match_id) AS last_seen_at
FROM match_elements
WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, payload_id DESC, place DESC) = 1
