WITH bodies AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON AS document
    FROM (SELECT 'matches' AS feed, * FROM match_payloads UNION ALL SELECT 'teams', * FROM team_payloads)
)
SELECT feed, payload_id, competition_id, fetched_at,
       if(feed = 'matches', json_extract(document, '$.matches[*]'), json_extract(document, '$.teams[*]')) AS elements,
       CASE WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(document) <> 'OBJECT' THEN 'unreadable'
            WHEN len(elements) = 0 THEN 'empty' END AS defect
FROM bodies
