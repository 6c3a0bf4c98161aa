-- uses: team_elements
WITH observations AS (
    SELECT team_id, fetched_at,
           {name: name, coach: coach_name, stadium: venue, foundation_year: founded, badge_url: crest} AS state
    FROM team_elements
    WHERE team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id, fetched_at ORDER BY payload_id DESC, place DESC) = 1
),
changes AS (
    FROM observations QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY team_id ORDER BY fetched_at)
)
SELECT team_id, row_number() OVER in_order AS version_no, state.*,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY team_id ORDER BY fetched_at)
