-- uses: latest_updates
SELECT id AS match_id, season.id AS season_id, status, match_minute, lastupdated AS silent_since
FROM latest_updates
WHERE status IN ('IN_PLAY', 'PAUSED') AND lastupdated < (SELECT max(lastupdated) FROM latest_updates) - INTERVAL 3 HOUR
