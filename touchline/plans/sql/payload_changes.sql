-- uses: match_elements
WITH steps AS (
    SELECT competition_id, payload_id AS later_id,
           lag(payload_id) OVER (PARTITION BY competition_id ORDER BY fetched_at, payload_id) AS earlier_id
    FROM (SELECT DISTINCT competition_id, payload_id, fetched_at FROM match_elements)
    QUALIFY earlier_id IS NOT NULL
),
listings AS (
    SELECT payload_id, match_id, status, match_date, [home_team_score, away_team_score] AS score
    FROM match_elements
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, match_id ORDER BY place DESC) = 1
),
earlier AS (FROM steps JOIN listings ON payload_id = earlier_id),
later AS (FROM steps JOIN listings ON payload_id = later_id)
SELECT later_id AS payload_id, match_id, competition_id,
       CASE WHEN earlier.payload_id IS NULL THEN 'added'
            WHEN later.payload_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       earlier.status AS old_status,
       later.status AS new_status,
       if(change_type = 'changed', earlier.match_date IS DISTINCT FROM later.match_date, NULL) AS date_changed,
       if(change_type = 'changed', earlier.score IS DISTINCT FROM later.score, NULL) AS score_changed
FROM earlier FULL JOIN later USING (later_id, match_id, competition_id)
WHERE change_type <> 'changed' OR date_changed OR score_changed OR old_status IS DISTINCT FROM new_status
