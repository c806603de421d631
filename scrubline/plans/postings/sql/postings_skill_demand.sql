-- uses: keyed_postings
SELECT year(scraped_at) || '-Q' || quarter(scraped_at) AS quarter, skill,
    count(*) FILTER (contains(lower(job_description), skill)) AS vacancies, vacancies / count(*) AS share,
    median(midpoint) FILTER (contains(lower(job_description), skill)) AS median_salary
FROM (
    SELECT *, unnest(['python', 'excel', 'aws', 'spark', 'hadoop', 'big data', 'tableau']) AS skill
    FROM keyed_postings WHERE posting_id IN (SELECT min(posting_id) FROM keyed_postings GROUP BY vacancy)
)
GROUP BY 1, 2
