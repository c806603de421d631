-- uses: widened_postings, cleaned_groups, postings_parse_salary
SELECT posting_id, kept_posting_id, copies, own.min_salary AS own_min_salary, own.max_salary AS own_max_salary,
    widened.min_salary, widened.max_salary
FROM (SELECT unnest(ids) AS posting_id, kept_posting_id, len(ids) AS copies FROM cleaned_groups)
JOIN postings_parse_salary AS own USING (posting_id)
JOIN widened_postings AS widened USING (posting_id)
