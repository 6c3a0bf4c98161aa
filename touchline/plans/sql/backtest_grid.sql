-- uses: venue_history
WITH rated AS (
    SELECT match_id, competition_id, season_id, home_team_score, away_team_score,
           ((200 * home_scored + home_played) // (2 * home_played)
            + (200 * away_conceded + away_played) // (2 * away_played)) / 200 AS lambda_home,
           ((200 * away_scored + away_played) // (2 * away_played)
            + (200 * home_conceded + home_played) // (2 * home_played)) / 200 AS lambda_away
    FROM venue_history
    WHERE home_played > 0 AND away_played > 0
)
SELECT *, cell // 11 AS h, cell % 11 AS a,
       exp(-lambda_home - lambda_away) * pow(lambda_home, h) * pow(lambda_away, a) / gamma(h + 1) / gamma(a + 1) AS p
FROM (SELECT *, unnest(range(121)) AS cell FROM rated)
