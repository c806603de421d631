-- Every usable rule that matches a posting, and the rule that wins that posting.
SELECT posting_id, rule_id, tag, first(rule_id) OVER (PARTITION BY posting_id ORDER BY priority, rule_id) AS winner
FROM job_postings JOIN keyword_rules
    ON contains(lower(CASE field_name WHEN 'job_title' THEN job_title WHEN 'job_description' THEN job_description END), lower(keyword))
WHERE priority IS NOT NULL AND tag IS NOT NULL AND keyword <> ''
