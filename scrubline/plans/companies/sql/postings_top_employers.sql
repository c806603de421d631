-- uses: keyed_postings
WITH employers AS (
    SELECT upper(regexp_extract(trim(location, ' '), ', ([A-Za-z]{2})$', 1)) AS state, company,
        count(DISTINCT lower(rtrim(job_title, ' '))) AS titles, count(*) AS postings
    FROM keyed_postings WHERE company IS NOT NULL AND state <> '' GROUP BY 1, 2
)
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY titles DESC, postings DESC, company))::INTEGER AS place,
    company, titles, postings, postings / sum(postings) OVER (PARTITION BY state) AS state_share
FROM employers QUALIFY place <= 5
