-- uses: result_sides
WITH numbered AS (
    SELECT team_id, match_date, row_number() OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS n,
           count(*) OVER (PARTITION BY team_id) AS played,
           CASE points WHEN 3 THEN ['winning', 'unbeaten'] WHEN 1 THEN ['unbeaten', 'winless']
                       ELSE ['winless', 'losing'] END AS kinds
    FROM result_sides
),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY team_id, kind ORDER BY n) AS island
    FROM (SELECT *, unnest(kinds) AS kind FROM numbered)
)
SELECT team_id, kind, count(*) AS longest_run, min(match_date) AS started_at, max(match_date) AS ended_at,
       max(if(max(n) = max(played), count(*), 0)) OVER (PARTITION BY team_id, kind) AS current_run
FROM islands
GROUP BY team_id, kind, island
QUALIFY row_number() OVER (PARTITION BY team_id, kind ORDER BY count(*) DESC, min(n)) = 1
