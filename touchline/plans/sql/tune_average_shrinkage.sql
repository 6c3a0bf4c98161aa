-- uses: venue_history
WITH trials AS (
    SELECT *,
           ((home_scored + 1.35e0 * k) / (home_played + k) + (away_conceded + 1.35e0 * k) / (away_played + k)) / 2
               AS home_rate,
           ((away_scored + 1.35e0 * k) / (away_played + k) + (home_conceded + 1.35e0 * k) / (home_played + k)) / 2
               AS away_rate
    FROM (SELECT *, unnest([1, 2, 4, 8, 16])::BIGINT AS k FROM venue_history)
),
errors AS (
    SELECT competition_id, k AS prior_weight, count(*) AS matches,
           avg(pow(home_rate - home_team_score, 2) + pow(away_rate - away_team_score, 2)) / 2 AS mean_squared_error,
           mean_squared_error - min(mean_squared_error) OVER (PARTITION BY competition_id) > 1e-9 AS is_worse
    FROM trials
    GROUP BY competition_id, k
)
SELECT * EXCLUDE (is_worse),
       row_number() OVER (PARTITION BY competition_id ORDER BY is_worse, prior_weight) = 1 AS is_best
FROM errors
