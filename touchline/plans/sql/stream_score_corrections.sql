-- uses: distinct_updates
SELECT update_id, match_id, lastupdated AS changed_at, if(status = 'FINISHED', 'rescored', 'withdrawn') AS alert,
       lag(home_team_score) OVER in_order AS old_home, lag(away_team_score) OVER in_order AS old_away,
       home_team_score AS new_home, away_team_score AS new_away
FROM distinct_updates
WHERE match_id IS NOT NULL AND lastupdated IS NOT NULL
WINDOW in_order AS (PARTITION BY match_id ORDER BY lastupdated, update_id)
QUALIFY lag(status) OVER in_order = 'FINISHED'
    AND (alert = 'withdrawn' OR old_home IS DISTINCT FROM new_home OR old_away IS DISTINCT FROM new_away)
