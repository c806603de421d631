-- uses: widened_postings, cleaned_groups, postings_parse_salary, postings_job_requirements, postings_numeric_bands
WITH places AS (
    SELECT posting_id,
        split_part(regexp_replace(trim(location, ' '), '(, *\p{L}{2}| \p{Lu}{2})\z', ''), ',', 1) AS location_city,
        upper(right(regexp_extract(trim(location, ' '), '(, *\p{L}{2}| \p{Lu}{2})\z'), 2)) AS location_state,
        split_part(regexp_replace(trim(headquarters, ' '), '(, *\p{L}{2}| \p{Lu}{2})\z', ''), ',', 1) AS hq_city,
        upper(right(regexp_extract(trim(headquarters, ' '), '(, *\p{L}{2}| \p{Lu}{2})\z'), 2)) AS hq_state,
        if(hq_state <> '', 'United States', regexp_extract(headquarters, ',([^,]*\p{L}[^,]*)\z', 1)) AS hq_country
    FROM job_postings
), labels AS (
    SELECT posting_id, CASE WHEN lower(trim(COLUMNS(* EXCLUDE (posting_id)), ' ')) NOT IN ('', '-1', 'unknown', 'n/a')
        THEN trim(COLUMNS(* EXCLUDE (posting_id)), ' ') END
    FROM (
        SELECT posting_id, job_title, company_name, type_of_ownership, industry, sector, places.* EXCLUDE (posting_id)
        FROM widened_postings JOIN places USING (posting_id)
    )
), ranges AS (
    SELECT posting_id, scraped_at,
        min(own.min_salary) FILTER (plausible) OVER vacancy AS lowest, max(own.max_salary) FILTER (plausible) OVER vacancy AS highest
    FROM widened_postings
    JOIN (SELECT posting_id, scraped_at, location, headquarters FROM job_postings) USING (posting_id)
    JOIN (SELECT *, min_salary > 0 AND max_salary BETWEEN min_salary AND 1000 AS plausible FROM postings_parse_salary) AS own USING (posting_id)
    WINDOW vacancy AS (PARTITION BY lower(rtrim(job_title, ' ')), lower(rtrim(company_name, ' ')), company_rating,
        lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' ')))
)
SELECT posting_id, scraped_at::DATE AS scraped_on, labels.* EXCLUDE (posting_id), job_role, job_level, skills,
    lowest AS min_salary, highest AS max_salary,
    if(rating BETWEEN 0 AND 5, rating, NULL) AS company_rating, bands.* EXCLUDE (posting_id),
    [trim(name, ' ') FOR name IN split(competitors, ',') IF lower(trim(name, ' ')) NOT IN ('', '-1', 'unknown', 'n/a')] AS competitors
FROM (
    SELECT *, try_cast(company_rating AS DOUBLE) AS rating
    FROM widened_postings WHERE posting_id IN (SELECT kept_posting_id FROM cleaned_groups)
)
JOIN ranges USING (posting_id)
JOIN labels USING (posting_id)
JOIN postings_job_requirements USING (posting_id)
JOIN postings_numeric_bands AS bands USING (posting_id)
