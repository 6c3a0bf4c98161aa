-- uses: team_match_rows
WITH uses AS (
    SELECT team_id, (SELECT count(*) FROM raw_teams WHERE id = team_id) AS dimension_rows,
           count(*) AS reference_count, count(DISTINCT season_id) AS seasons, max(match_date) AS last_match_date
    FROM team_match_rows
    WHERE team_id IS NOT NULL
    GROUP BY team_id
)
SELECT team_id, if(dimension_rows = 0, 'missing', 'repeated') AS problem, * EXCLUDE (team_id)
FROM uses
WHERE dimension_rows <> 1
