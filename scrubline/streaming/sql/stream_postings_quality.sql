-- uses: keyed_postings
SELECT scraped_at::DATE - days_back::INTEGER AS window_start, count(*) AS postings, count(*) - count(low) AS no_salary,
    count(*) FILTER (list_has_all(['', '-1', 'unknown'], [lower(rtrim(coalesce(fact, ''), ' ')) FOR fact IN [headquarters, size, sector]])) AS no_facts,
    postings >= 5 AND 4 * greatest(no_salary, no_facts) > postings AS alert
FROM (SELECT *, unnest(range(7)) AS days_back FROM keyed_postings)
GROUP BY 1
