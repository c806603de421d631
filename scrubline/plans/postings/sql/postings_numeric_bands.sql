WITH words AS (
    SELECT *, lower(trim(size, ' ')) AS s, lower(trim(revenue, ' ')) AS r, trim(founded, ' ') AS f,
        CASE WHEN regexp_full_match(s, '(\d{1,9} to \d{1,9}|\d{1,9}\+) employees') THEN regexp_extract_all(s, '\d+') END AS heads,
        regexp_extract_all(r, '\d+(?:\.\d+)?')::DOUBLE[] AS amounts,
        [if(unit = 'million', 1e6, 1e9) FOR unit IN regexp_extract_all(r, '[mb]illion')] AS units,
        r.regexp_replace('\d+(\.\d+)?', 'N', 'g').regexp_replace('[mb]illion', 'U', 'g') AS form
    FROM job_postings
)
SELECT posting_id, heads[1]::BIGINT AS min_employees, heads[2]::BIGINT AS max_employees,
    CASE WHEN form IN ('$N to $N U (usd)', '$N U to $N U (usd)', '$N+ U (usd)') THEN amounts[1] * units[1]
        WHEN form = 'less than $N U (usd)' THEN 0 END AS min_revenue,
    CASE WHEN form IN ('$N to $N U (usd)', '$N U to $N U (usd)', 'less than $N U (usd)') THEN amounts[-1] * units[-1] END AS max_revenue,
    CASE WHEN regexp_full_match(f, '\d{4}') AND try_cast(f AS INTEGER) <= year(scraped_at)
        THEN year(scraped_at) - try_cast(f AS INTEGER) END::INTEGER AS company_age
FROM words
