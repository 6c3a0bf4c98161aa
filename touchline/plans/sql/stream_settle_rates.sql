-- uses: distinct_updates
WITH rates AS (
    SELECT DISTINCT fixture_id, is_home, issued_at, goal_rate
    FROM goal_rates
    WHERE fixture_id IS NOT NULL AND is_home IS NOT NULL AND issued_at IS NOT NULL
      AND isfinite(goal_rate) AND goal_rate >= 0
)
SELECT rates.*, update_id, lastupdated AS settled_at, if(is_home, home_team_score, away_team_score) AS goals
FROM rates
LEFT JOIN distinct_updates
    ON match_id = fixture_id AND status = 'FINISHED'
   AND lastupdated > issued_at AND lastupdated <= issued_at + INTERVAL 336 HOUR
QUALIFY row_number() OVER (PARTITION BY fixture_id, is_home, issued_at, goal_rate
                           ORDER BY lastupdated DESC, update_id DESC) = 1
