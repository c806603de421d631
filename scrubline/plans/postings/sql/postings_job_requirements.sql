SELECT posting_id,
    CASE WHEN len(skills) = 0 THEN 'N/A' ELSE replace(array_to_string(skills, ' - '), 'tableau', 'tableau ') || ' ' END AS job_requirements,
    skills
FROM (
    SELECT posting_id, [
        replace(skill, ' ', '-') FOR skill IN ['python', 'excel', 'aws', 'spark', 'hadoop', 'big data', 'tableau']
        IF contains(lower(job_description), skill)
    ] AS skills
    FROM job_postings
)
