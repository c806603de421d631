-- uses: keyed_postings
SELECT min(posting_id) AS first_posting_id, count(*) AS postings, min(scraped_at)::DATE AS first_seen, max(scraped_at)::DATE AS last_seen,
    first(posting_id ORDER BY scraped_at DESC, posting_id DESC) AS latest_posting_id, min(low) AS min_salary, max(high) AS max_salary
FROM keyed_postings GROUP BY vacancy
