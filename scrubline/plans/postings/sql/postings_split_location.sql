SELECT posting_id, CASE WHEN parts['state'] <> '' THEN parts['city'] ELSE location END AS location_city,
    nullif(parts['state'], '') AS location_state
FROM (SELECT *, regexp_extract(trim(location, ' '), '(?s)^(.*). ([^ ].)$', ['city', 'state']) AS parts FROM job_postings)
