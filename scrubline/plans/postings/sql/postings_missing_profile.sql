WITH cells AS (
    SELECT column_name, length(cell) AS width, lower(rtrim(cell, ' ')) AS folded,
        CASE WHEN cell IS NULL THEN 'null' WHEN folded = '' THEN 'blank' WHEN folded = '-1' THEN 'minus_one'
            WHEN starts_with(folded, 'unknown') THEN 'unknown' ELSE 'good' END AS kind,
        count(*) OVER (PARTITION BY column_name, folded) AS frequency
    FROM job_postings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (posting_id, scraped_at))))
)
SELECT column_name, count(*) FILTER (kind = 'null') AS null_cells, count(*) FILTER (kind = 'blank') AS blank_cells,
    count(*) FILTER (kind = 'minus_one') AS minus_one_cells, count(*) FILTER (kind = 'unknown') AS unknown_cells,
    count(*) FILTER (kind = 'good') AS good_cells, (min(width) FILTER (kind = 'good'))::INTEGER AS min_length,
    (max(width) FILTER (kind = 'good'))::INTEGER AS max_length, avg(width) FILTER (kind = 'good') AS mean_length,
    first(folded ORDER BY frequency DESC, folded) FILTER (kind = 'good') AS top_value, max(frequency) FILTER (kind = 'good') AS top_count
FROM unnest(['job_title', 'salary_estimate', 'job_description', 'company_name', 'location', 'headquarters', 'size', 'founded',
    'type_of_ownership', 'industry', 'sector', 'revenue', 'competitors']) AS declared(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY 1
