-- uses: postings_job_role
WITH titles AS (
    SELECT job_role, verdict, lower(rtrim(job_title, ' ')) AS title, count(*) AS n
    FROM job_postings JOIN postings_job_role USING (posting_id)
    JOIN (SELECT posting_id, arg_max(reviewed_role, review_id) AS verdict FROM posting_reviews WHERE reviewed_role IS NOT NULL GROUP BY 1)
        USING (posting_id)
    GROUP BY 1, 2, 3
)
SELECT job_role, verdict AS reviewed_role, sum(n)::BIGINT AS postings, sum(n) / sum(sum(n)) OVER (PARTITION BY job_role) AS share_of_role,
    first(title ORDER BY n DESC, title) FILTER (title IS NOT NULL) AS top_title
FROM titles GROUP BY 1, 2
