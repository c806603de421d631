-- uses: postings_clean
SELECT job_role, job_level, count(*) AS postings, count(min_salary + max_salary) AS with_salary, avg(min_salary) AS mean_min_salary,
    avg(max_salary) AS mean_max_salary, median((min_salary + max_salary) / 2) AS median_salary
FROM postings_clean GROUP BY 1, 2
