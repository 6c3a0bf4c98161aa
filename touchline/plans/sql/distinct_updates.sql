SELECT DISTINCT
       update_id, received_at, lastupdated, id AS match_id, competition.id AS competition_id, season.id AS season_id,
       hometeam.id AS home_team_id, awayteam.id AS away_team_id, utcdate AS match_date, status, match_minute,
       try_cast(regexp_extract(score.fulltime.home, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS home_team_score,
       try_cast(regexp_extract(score.fulltime.away, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS away_team_score
FROM match_updates
