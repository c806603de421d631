WITH cells AS (
    SELECT 'cafe_transactions' AS table_name, *
    FROM (SELECT row_number() OVER () AS id, * FROM cafe_transactions) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL
    SELECT 'job_postings', *
    FROM (SELECT * EXCLUDE (scraped_at) FROM job_postings) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (posting_id))))
), known AS MATERIALIZED (
    SELECT table_name, id, name,
        CASE WHEN lower(rtrim(cell, ' ')) NOT IN ('', 'error', 'unknown', if(table_name = 'job_postings', '-1', '')) THEN lower(rtrim(cell, ' ')) END AS folded
    FROM cells
), combinations AS (
    SELECT table_name, a.name AS determinant, b.name AS dependent, a.folded AS given, b.folded AS implied, count(b.folded) AS n, count(*) AS all_rows
    FROM known a JOIN known b USING (table_name, id)
    WHERE a.name <> b.name AND a.folded IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT table_name, determinant, dependent, sum(n) AS paired, count(*) AS keys, sum(n - agreeing) AS against, sum(all_rows - n) AS gaps
    FROM (SELECT table_name, determinant, dependent, given, sum(n) AS n, max(n) AS agreeing, sum(all_rows) AS all_rows FROM combinations GROUP BY ALL)
    WHERE n > 0 GROUP BY ALL
), commonest AS (
    SELECT table_name, determinant, dependent, max(n) AS top
    FROM (SELECT table_name, determinant, dependent, implied, sum(n) AS n FROM combinations GROUP BY ALL) GROUP BY ALL
), names AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('cafe_transactions', 'job_postings') AND data_type = 'VARCHAR'
)
SELECT table_name, determinant, dependent, coalesce(paired, 0)::BIGINT AS pair_rows, coalesce(keys, 0) AS determinant_values,
    coalesce(against, 0)::BIGINT AS violations, (paired - keys - against) / nullif(paired - keys, 0) AS strength,
    top / paired AS baseline, coalesce(gaps, 0)::BIGINT AS fillable_cells
FROM (SELECT table_name, a.column_name AS determinant, b.column_name AS dependent FROM names a JOIN names b USING (table_name))
LEFT JOIN figures USING (table_name, determinant, dependent)
LEFT JOIN commonest USING (table_name, determinant, dependent)
WHERE determinant <> dependent
