-- The postings with their salary bounds, their company and their vacancy.
SELECT *,
    regexp_extract(salary_estimate, '^ *\$(\d+(?:\.\d+)?)[kK] *- *\$(\d+(?:\.\d+)?)[kK]', ['low', 'high']) AS bounds,
    nullif(bounds['low'], '')::DOUBLE AS low, nullif(bounds['high'], '')::DOUBLE AS high, (low + high) / 2 AS midpoint,
    nullif(nullif(lower(trim(regexp_replace(trim(company_name, ' '), '[ \n]\d\.\d$', ''), ' ')), ''), '-1') AS company,
    dense_rank() OVER (ORDER BY lower(rtrim(job_title, ' ')), lower(rtrim(company_name, ' ')),
        lower(rtrim(location, ' ')), lower(rtrim(headquarters, ' '))) AS vacancy
FROM job_postings
