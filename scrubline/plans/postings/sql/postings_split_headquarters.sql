SELECT posting_id, nullif(regexp_extract(trimmed, '^([^,]*),', 1), '') AS hq_city,
    CASE WHEN length(region) <= 2 THEN region END AS hq_state,
    CASE WHEN length(region) <= 2 THEN 'United state' ELSE region END AS hq_country
FROM (
    SELECT posting_id, trim(headquarters, ' ') AS trimmed, nullif(regexp_replace(trimmed, '(?s)^([^,]*,)?.?', ''), '1') AS region
    FROM job_postings
)
