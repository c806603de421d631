-- uses: keyed_postings
SELECT *, row_number() OVER (ORDER BY min_salary NULLS FIRST, max_salary NULLS FIRST, posting_id) AS job_index
FROM (
    SELECT posting_id, min(low) OVER alike AS min_salary, max(high) OVER alike AS max_salary, count(*) OVER alike AS vacancy_postings
    FROM keyed_postings WINDOW alike AS (PARTITION BY vacancy)
)
