-- uses: postings_normalize_title, roles
SELECT posting_id, (SELECT arg_min(label, position) FROM roles WHERE regexp_matches(job_title_cleaned, keywords)) AS job_role
FROM postings_normalize_title
