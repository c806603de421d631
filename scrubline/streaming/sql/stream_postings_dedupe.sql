-- The id is that of the copy which arrived first; here, the lowest.
WITH adverts AS (
    SELECT min(posting_id) AS first_id, lower(rtrim(COLUMNS(* EXCLUDE (posting_id, scraped_at)), ' ')) FROM job_postings GROUP BY ALL
)
SELECT first_id AS posting_id, job_title, company_name, location, salary_estimate, length(job_description)::INTEGER AS description_length
FROM adverts
