-- uses: payload_arrays
SELECT competition_id, payload_id, fetched_at, place,
       try_cast(element ->> 'id' AS BIGINT) AS team_id,
       element ->> 'name' AS name,
       element ->> '$.coach.name' AS coach_name,
       element ->> 'venue' AS venue,
       try_cast(element ->> 'founded' AS BIGINT) AS founded,
       element ->> 'crest' AS crest
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM payload_arrays
    WHERE feed = 'teams' AND defect IS NULL
)
