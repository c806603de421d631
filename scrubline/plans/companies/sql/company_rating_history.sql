-- uses: keyed_postings
WITH days AS (
    SELECT company, scraped_at::DATE AS seen_on, first(right(trim(company_name, ' '), 3) ORDER BY scraped_at DESC, posting_id DESC)::DOUBLE AS rating
    FROM keyed_postings WHERE company IS NOT NULL AND regexp_matches(trim(company_name, ' '), '[ \n]\d\.\d$') GROUP BY 1, 2
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY company ORDER BY seen_on) - row_number() OVER (PARTITION BY company, rating ORDER BY seen_on) AS run
    FROM days
)
SELECT company, min(seen_on) AS valid_from, lead(min(seen_on)) OVER (PARTITION BY company ORDER BY min(seen_on)) AS valid_to,
    rating, count(*) AS days_seen
FROM runs GROUP BY company, rating, run
