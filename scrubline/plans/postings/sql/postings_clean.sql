-- uses: widened_postings, cleaned_groups
SELECT * EXCLUDE (posting_id) FROM widened_postings WHERE posting_id IN (SELECT kept_posting_id FROM cleaned_groups)
