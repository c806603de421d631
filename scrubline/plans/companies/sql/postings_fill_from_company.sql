-- uses: keyed_postings
WITH cells AS (
    SELECT posting_id, name, CASE WHEN lower(rtrim(cell, ' ')) NOT IN ('', '-1', 'unknown') THEN cell END AS own,
        CASE WHEN company IS NULL THEN own ELSE coalesce(
            last_value(own IGNORE NULLS) OVER (PARTITION BY company, name ORDER BY scraped_at, posting_id),
            last_value(own IGNORE NULLS) OVER (PARTITION BY company, name ORDER BY scraped_at DESC, posting_id DESC)) END AS filled
    FROM keyed_postings UNPIVOT INCLUDE NULLS (cell FOR name IN (headquarters, size, industry, sector))
)
SELECT posting_id, max(filled) FILTER (name = 'headquarters') AS headquarters, max(filled) FILTER (name = 'size') AS size,
    max(filled) FILTER (name = 'industry') AS industry, max(filled) FILTER (name = 'sector') AS sector,
    (count(filled) - count(own))::INTEGER AS filled_cells
FROM cells GROUP BY 1
