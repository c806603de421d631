-- uses: postings_normalize_title, postings_job_role, roles
WITH hits AS (
    SELECT DISTINCT posting_id, job_title, job_role, trim(word, ' ') AS keyword,
        trim(unnest(regexp_extract_all(job_title_cleaned, if(word[1] = ' ', '', '[^ ]*?') || word || '[^ ]*')), ' ') AS found_in
    FROM job_postings
    JOIN postings_normalize_title USING (posting_id)
    JOIN postings_job_role USING (posting_id)
    JOIN (SELECT label AS job_role, unnest(split(keywords, '|')) AS word FROM roles) USING (job_role)
), titles AS (
    SELECT job_role, keyword, found_in, job_title, count(*) AS n FROM hits
    WHERE posting_id NOT IN (SELECT posting_id FROM hits WHERE found_in = keyword)
    GROUP BY ALL
)
SELECT job_role, keyword, found_in, sum(n)::BIGINT AS postings, first(job_title ORDER BY n DESC, job_title) AS example_title
FROM titles GROUP BY ALL
