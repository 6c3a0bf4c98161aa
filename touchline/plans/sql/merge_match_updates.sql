-- uses: latest_updates
WITH winners AS (
    SELECT *, if(EXISTS (FROM raw_matches AS held WHERE held.id = latest.id), 'updated', 'inserted') AS merge_action
    FROM latest_updates AS latest
    WHERE NOT EXISTS (FROM raw_matches AS held WHERE held.id = latest.id AND held.lastupdated >= latest.lastupdated)
)
SELECT id AS match_id, season.id AS season_id, hometeam.id AS home_team_id, awayteam.id AS away_team_id,
       utcdate AS match_date,
       try_cast(regexp_extract(score.fulltime.home, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS home_team_score,
       try_cast(regexp_extract(score.fulltime.away, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS away_team_score,
       status, lastupdated, merge_action
FROM (FROM winners UNION ALL BY NAME SELECT *, 'kept' AS merge_action FROM raw_matches ANTI JOIN winners USING (id))
