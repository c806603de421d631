-- uses: widened_postings
-- The ids of the postings that collapse into each cleaned row.
SELECT list_min(ids) AS kept_posting_id, ids
FROM (SELECT list(posting_id) AS ids, lower(rtrim(COLUMNS(* EXCLUDE (posting_id))::VARCHAR, ' ')) FROM widened_postings GROUP BY ALL)
