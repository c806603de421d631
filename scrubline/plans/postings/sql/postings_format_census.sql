SELECT column_name, cell.regexp_replace('[0-9]+', '9', 'g').regexp_replace('[A-Za-z\x{80}-\x{10FFFF}]+', 'a', 'g') AS shape,
    count(*) AS cells, count(*) / (SELECT count(*) FROM job_postings) AS share, min(cell) AS example
FROM job_postings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (salary_estimate, location, headquarters, size, founded, revenue))
GROUP BY 1, 2
