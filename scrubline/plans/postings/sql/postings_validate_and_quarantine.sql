-- uses: keyed_postings
WITH present AS (
    SELECT posting_id, scraped_at, low, high,
        nullif(nullif(nullif(lower(trim(COLUMNS(['job_title', 'company_name', 'job_description', 'salary_estimate', 'founded', 'size']), ' ')),
            ''), '-1'), 'unknown')
    FROM keyed_postings
)
SELECT posting_id, concat_ws(',',
    CASE WHEN job_title IS NULL THEN 'no_title' END,
    CASE WHEN company_name IS NULL THEN 'no_company' END,
    CASE WHEN job_description IS NULL THEN 'no_description' END,
    CASE WHEN salary_estimate IS NOT NULL AND low IS NULL THEN 'bad_salary' END,
    CASE WHEN low > high THEN 'reversed_salary' END,
    CASE WHEN NOT regexp_full_match(founded, '\d{4}') OR try_cast(founded AS INTEGER) > year(scraped_at) THEN 'bad_founded' END,
    CASE WHEN NOT regexp_full_match(size, '(\d+ to \d+|\d+\+) employees') THEN 'bad_size' END
) AS reasons
FROM present WHERE reasons <> ''
