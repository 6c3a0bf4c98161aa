-- uses: distinct_updates
WITH events AS (
    SELECT *, coalesce(epoch_us(lastupdated) - epoch_us(lag(lastupdated) OVER in_order) > 3600000000, true) AS opens
    FROM distinct_updates
    WHERE status IN ('IN_PLAY', 'PAUSED', 'FINISHED') AND competition_id IS NOT NULL AND lastupdated IS NOT NULL
    WINDOW in_order AS (PARTITION BY competition_id ORDER BY lastupdated)
)
SELECT competition_id, min(lastupdated) AS first_update_at, max(lastupdated) AS last_update_at, count(*) AS updates,
       count(*) FILTER (status = 'FINISHED') AS final_updates
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY competition_id ORDER BY lastupdated) AS session_no FROM events)
GROUP BY competition_id, session_no
