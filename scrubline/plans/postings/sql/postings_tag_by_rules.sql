-- uses: rule_matches
SELECT posting_id, rule_id, coalesce(tag, 'Unclassified') AS tag
FROM job_postings LEFT JOIN (SELECT * FROM rule_matches WHERE rule_id = winner) USING (posting_id)
