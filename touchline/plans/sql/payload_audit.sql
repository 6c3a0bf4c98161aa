-- uses: payload_arrays
SELECT feed, payload_id, competition_id,
       coalesce(defect, if(row_number() OVER newest_first = 1, 'loaded', 'superseded')) AS outcome,
       if(defect IS NULL, len(elements), NULL) AS element_count
FROM payload_arrays
WINDOW newest_first AS (PARTITION BY feed, competition_id, defect ORDER BY fetched_at DESC, payload_id DESC)
