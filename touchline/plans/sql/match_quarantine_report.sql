-- uses: judged_match_rows
SELECT competition_id, reason, count(*) AS row_count, count(DISTINCT match_id) AS matches
FROM judged_match_rows
GROUP BY ALL
