WITH flat AS (
    SELECT id AS match_id, lastupdated, {
        competition_id: competition.id, competition_type: competition.type, season_id: season.id,
        home_team_id: hometeam.id, away_team_id: awayteam.id, match_date: utcdate, matchday: matchday,
        home_team_score: try_cast(regexp_extract(score.fulltime.home, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT),
        away_team_score: try_cast(regexp_extract(score.fulltime.away, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT),
        status: status
    } AS fields
    FROM raw_matches
),
compared AS (
    SELECT match_id, fields.*,
           rank() OVER (PARTITION BY match_id ORDER BY lastupdated DESC NULLS LAST) AS age,
           count(DISTINCT fields) OVER (PARTITION BY match_id, lastupdated) AS variants,
           row_number() OVER (PARTITION BY match_id, lastupdated) AS copy_no
    FROM flat
)
SELECT * EXCLUDE (age, variants, copy_no),
       CASE WHEN match_id IS NULL THEN 'null_id'
            WHEN age > 1 THEN 'superseded'
            WHEN variants > 1 THEN 'conflict'
            WHEN copy_no > 1 THEN 'copy'
            WHEN list_count([competition_id, season_id, home_team_id, away_team_id, matchday]) < 5
                 OR match_date IS NULL THEN 'missing_field'
            WHEN home_team_id = away_team_id THEN 'self_match'
            WHEN coalesce(status, '') NOT IN ('SCHEDULED', 'TIMED', 'FINISHED', 'POSTPONED', 'CANCELLED')
                THEN 'bad_status'
            WHEN status = 'FINISHED' AND least(coalesce(home_team_score, -1), coalesce(away_team_score, -1)) < 0
                THEN 'bad_score'
            ELSE 'accepted' END AS reason
FROM compared
