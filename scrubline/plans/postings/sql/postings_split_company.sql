SELECT posting_id, CASE WHEN rated THEN left(trimmed, -4) ELSE company_name END AS company_name,
    CASE WHEN rated THEN try_cast(right(trimmed, 4) AS DOUBLE) END AS company_rating
FROM (
    SELECT *, trim(company_name, ' ') AS trimmed,
        length(trimmed) >= 4 AND regexp_full_match(right(trimmed, 4), '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)') AS rated
    FROM job_postings
)
