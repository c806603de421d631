-- Each CSV line with its fields, unquoted, and its status.
SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS content,
    list_transform(
        regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields,
    CASE
        WHEN trim(content, ' ') = '' THEN 'blank'
        WHEN NOT regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),){8}') THEN 'malformed'
        WHEN lower(fields[1]) = 'transaction_id' THEN 'header'
        ELSE 'ok'
    END AS status
FROM cafe_csv_lines
