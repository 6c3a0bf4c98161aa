-- uses: payload_arrays
SELECT competition_id, payload_id, fetched_at, place,
       try_cast(element ->> 'id' AS BIGINT) AS match_id,
       try_cast(element ->> '$.season.id' AS BIGINT) AS season_id,
       try_cast(element ->> '$.season.startDate' AS DATE) AS starts_on,
       try_cast(element ->> '$.season.endDate' AS DATE) AS ends_on,
       try_cast(element ->> '$.season.winner.id' AS BIGINT) AS winner_team_id,
       try_cast(element ->> '$.homeTeam.id' AS BIGINT) AS home_team_id,
       try_cast(element ->> '$.awayTeam.id' AS BIGINT) AS away_team_id,
       try_cast(element ->> 'utcDate' AS TIMESTAMPTZ) AS match_date,
       try_cast(element ->> 'lastUpdated' AS TIMESTAMPTZ) AS lastupdated,
       try_cast(element ->> 'matchday' AS BIGINT) AS matchday,
       element ->> 'status' AS status,
       element ->> '$.score.fullTime.home' AS home_score,
       element ->> '$.score.fullTime.away' AS away_score,
       try_cast(regexp_extract(home_score, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS home_team_score,
       try_cast(regexp_extract(away_score, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS away_team_score
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS place
    FROM payload_arrays
    WHERE feed = 'matches' AND defect IS NULL
)
