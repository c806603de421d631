-- uses: keyed_postings
WITH votes AS (
    SELECT company, name, lower(rtrim(cell, ' ')) AS folded, count(*) AS n, max(posting_id) AS latest, arg_max(cell, posting_id) AS spelling
    FROM keyed_postings UNPIVOT (cell FOR name IN (headquarters, size, founded, type_of_ownership, industry, sector, revenue))
    WHERE folded NOT IN ('', '-1') AND NOT starts_with(folded, 'unknown') GROUP BY 1, 2, 3
), facts AS (
    SELECT company, map(list(name), list(winner)) AS fact, count(*) FILTER (choices > 1) AS disputed
    FROM (SELECT company, name, first(spelling ORDER BY n DESC, latest DESC) AS winner, count(*) AS choices FROM votes GROUP BY 1, 2)
    GROUP BY 1
)
SELECT activity.*, fact['headquarters'] AS headquarters, fact['size'] AS size, fact['founded'] AS founded,
    fact['type_of_ownership'] AS type_of_ownership, fact['industry'] AS industry, fact['sector'] AS sector, fact['revenue'] AS revenue,
    coalesce(disputed, 0)::INTEGER AS disputed_columns
FROM (
    SELECT company, count(*) AS postings, min(scraped_at)::DATE AS first_seen, max(scraped_at)::DATE AS last_seen
    FROM keyed_postings WHERE company IS NOT NULL GROUP BY 1
) AS activity
LEFT JOIN facts USING (company)
