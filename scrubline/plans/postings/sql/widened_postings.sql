-- uses: postings_parse_salary, postings_split_company, postings_split_location, postings_split_headquarters, postings_company_facts, postings_job_level, postings_job_role, postings_job_requirements
-- Every posting in the cleaned columns, with the widest salary range of its vacancy.
SELECT posting_id, job_title, job_role, job_level, job_requirements,
    min(min_salary) OVER vacancy AS min_salary, max(max_salary) OVER vacancy AS max_salary, salary_estimation_method, c.company_name,
    coalesce(printf('%g', company_rating), 'N/A') AS company_rating, location_city,
    coalesce(location_state, 'N/A') AS location_state, coalesce(hq_country, 'N/A') AS hq_country,
    coalesce(hq_state, 'N/A') AS hq_state, coalesce(hq_city, 'N/A') AS hq_city,
    coalesce(COLUMNS(facts.* EXCLUDE (posting_id)), 'N/A'), job_description
FROM (SELECT posting_id, job_title, job_description, location, headquarters FROM job_postings)
JOIN postings_parse_salary USING (posting_id)
JOIN postings_split_company AS c USING (posting_id)
JOIN postings_split_location USING (posting_id)
JOIN postings_split_headquarters USING (posting_id)
JOIN postings_company_facts AS facts USING (posting_id)
JOIN postings_job_level USING (posting_id)
JOIN postings_job_role USING (posting_id)
JOIN postings_job_requirements USING (posting_id)
WINDOW vacancy AS (PARTITION BY lower(rtrim(job_title, ' ')), lower(rtrim(c.company_name, ' ')), company_rating,
    lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' ')))
