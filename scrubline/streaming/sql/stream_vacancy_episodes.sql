-- uses: keyed_postings
WITH marked AS (
    SELECT *, scraped_at > lag(scraped_at) OVER (PARTITION BY vacancy ORDER BY scraped_at) + INTERVAL 720 HOURS AS after_pause FROM keyed_postings
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY vacancy ORDER BY scraped_at) AS episode FROM marked
)
SELECT min(posting_id) AS first_posting_id, count(*) AS postings, min(scraped_at)::DATE AS first_seen, max(scraped_at)::DATE AS last_seen,
    min(low) AS min_salary, max(high) AS max_salary
FROM numbered GROUP BY vacancy, episode
