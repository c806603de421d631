-- uses: judged_lines
SELECT file_name, count(*) FILTER (status = 'ok') AS records, count(*) FILTER (status = 'header') AS headers,
    count(*) FILTER (status = 'blank') AS blank_lines, count(*) FILTER (status = 'malformed') AS malformed_lines,
    min(line_no) FILTER (status = 'malformed') AS first_bad_line,
    CASE WHEN records = 0 OR 10 * malformed_lines > count(*) THEN 'reject' ELSE 'accept' END AS verdict
FROM judged_lines GROUP BY 1
