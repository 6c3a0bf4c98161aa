-- uses: payload_arrays, match_elements, distinct_updates
WITH fetches AS (
    SELECT *, count(*) FILTER (defect IS NULL) OVER (
               PARTITION BY feed, competition_id ORDER BY fetched_at DESC, payload_id DESC) AS usable_since
    FROM payload_arrays
    WHERE fetched_at <= TIMESTAMPTZ '2026-04-15 18:00:00Z'
), loaded AS (
    FROM fetches WHERE defect IS NULL AND usable_since = 1
), heard AS (
    FROM distinct_updates WHERE received_at <= TIMESTAMPTZ '2026-04-15 18:00:00Z' AND competition_id IS NOT NULL
), timed AS (
    SELECT competition_id,
           max(fetched_at) FILTER (feed = 'matches') AS matches_fetched_at,
           max(fetched_at) FILTER (feed = 'teams') AS teams_fetched_at
    FROM (SELECT competition_id FROM fetches UNION SELECT competition_id FROM heard) LEFT JOIN loaded USING (competition_id)
    GROUP BY competition_id
), counted AS (
    SELECT *,
           (SELECT count(*) FROM fetches f WHERE f.competition_id = t.competition_id AND usable_since = 0) AS failed_fetches,
           (SELECT count(DISTINCT match_id) FROM match_elements e
            WHERE e.competition_id = t.competition_id
              AND payload_id IN (SELECT payload_id FROM loaded WHERE feed = 'matches')
              AND status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED')
              AND match_date < TIMESTAMPTZ '2026-04-15 15:00:00Z') AS overdue_matches,
           (SELECT count(DISTINCT match_id) FROM heard h
            WHERE h.competition_id = t.competition_id
              AND lastupdated > coalesce(matches_fetched_at, '-infinity')) AS changed_matches
    FROM timed t
)
SELECT *, matches_fetched_at IS NULL OR teams_fetched_at IS NULL OR overdue_matches + changed_matches > 0 AS fetch_due
FROM counted
