-- uses: stage_matches
SELECT match_id AS fixture_id, 2 * count(*) AS row_count, count(DISTINCT staged) AS versions,
       count(*) FILTER (status = 'FINISHED') AS finished_copies
FROM stage_matches AS staged
GROUP BY match_id
HAVING count(*) > 1
