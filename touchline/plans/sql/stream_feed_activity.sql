-- uses: distinct_updates
SELECT to_timestamp(floor(epoch(lastupdated) / 3600) * 3600) AS window_start, count(*) AS updates,
       count(*) FILTER (status IN ('IN_PLAY', 'PAUSED')) AS live_updates,
       count(*) FILTER (status = 'FINISHED') AS final_updates,
       count(*) FILTER (epoch_us(received_at) - epoch_us(lastupdated) > 600000000) AS late_updates,
       max(received_at) AS last_received_at
FROM distinct_updates
WHERE lastupdated IS NOT NULL
GROUP BY ALL
