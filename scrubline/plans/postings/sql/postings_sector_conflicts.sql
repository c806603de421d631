WITH labelled AS (
    SELECT * FROM (SELECT posting_id, lower(rtrim(industry, ' ')) AS industry, lower(rtrim(sector, ' ')) AS sector FROM job_postings)
    WHERE industry NOT IN ('', '-1', 'unknown') AND sector NOT IN ('', '-1', 'unknown')
), usual AS (
    SELECT industry, first(sector ORDER BY n DESC, sector) AS usual_sector, max(n) / sum(n) AS support
    FROM (SELECT industry, sector, count(*) AS n FROM labelled GROUP BY 1, 2) GROUP BY 1
)
SELECT posting_id, industry, sector, usual_sector, support FROM labelled JOIN usual USING (industry) WHERE sector <> usual_sector
