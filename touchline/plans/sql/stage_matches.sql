SELECT
    id AS match_id,
    season.id AS season_id,
    season.startdate AS season_start_date,
    season.enddate AS season_end_date,
    season.winner AS season_winner,
    hometeam.id AS home_team_id,
    awayteam.id AS away_team_id,
    utcdate AS match_date,
    matchday,
    try_cast(regexp_extract(score.fulltime.home, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS home_team_score,
    try_cast(regexp_extract(score.fulltime.away, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS away_team_score,
    status
FROM raw_matches
