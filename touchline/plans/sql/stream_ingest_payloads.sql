-- uses: match_elements
SELECT payload_id, competition_id, fetched_at, count(*) AS elements, count(DISTINCT match_id) AS matches,
       count(*) FILTER (status = 'FINISHED') AS finished, max(lastupdated) AS last_change_at
FROM match_elements
GROUP BY ALL
