-- uses: postings_normalize_title
-- The seniority classes in order, with their keywords in titles and in descriptions.
WITH levels(position, label, in_title, in_description) AS (VALUES
    (1, 'Manager / Director', 'chief|executive|officer|vp|head|director|manager ', 'chief |executive |officer |vp|head |director |manager '),
    (2, 'Lead / Principal', 'lead |principal|staff|architect|expert|technical specialist', 'lead |principal |staff |architect |expert |technical specialist'),
    (3, 'Senior', 'senior|sr|iii| iv', 'senior|sr |iii| iv'),
    (4, 'Entry / junior', 'intern |entry|junior|jr|associate|early career|assistant', 'intern |entry |junior| jr |associate |early career|assistant')
)
SELECT posting_id, coalesce(
    (SELECT arg_min(label, position) FROM levels WHERE regexp_matches(job_title_cleaned, in_title)),
    (SELECT arg_min(label, position) FROM levels WHERE regexp_matches(lower(job_description), in_description)),
    'Mid-Level') AS job_level
FROM job_postings JOIN postings_normalize_title USING (posting_id)
