SELECT posting_id,
    CASE WHEN lower(rtrim(size, ' ')) NOT IN ('-1', 'unknown')
        THEN if(contains(size, '+'), left(headcount, -1), regexp_replace(headcount, ' to ', '-', 'gi')) END AS company_size,
    CASE WHEN rtrim(founded, ' ') <> '-1' THEN founded END AS founded_year,
    CASE WHEN lower(rtrim(type_of_ownership, ' ')) NOT IN ('-1', 'unknown') THEN type_of_ownership END AS type_of_ownership,
    CASE WHEN rtrim(industry, ' ') <> '-1' THEN industry END AS industry,
    CASE WHEN rtrim(sector, ' ') <> '-1' THEN sector END AS sector,
    CASE WHEN trim(turnover, ' ') <> '' THEN turnover END AS revenue_usd,
    CASE WHEN rtrim(competitors, ' ') <> '-1' THEN competitors END AS competitors
FROM (
    SELECT *, left(trim(size, ' '), greatest(instr(lower(trim(size, ' ')), 'employees') - 1, 0)) AS headcount,
        replace(left(revenue, greatest(instr(lower(revenue), '(usd)') - 1, 0)), '$', '') AS turnover
    FROM job_postings
)
