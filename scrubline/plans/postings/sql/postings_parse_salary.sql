-- uses: keyed_postings
SELECT posting_id, low AS min_salary, high AS max_salary,
    CASE WHEN low IS NOT NULL AND opens > 0 AND closes - opens > 5 THEN salary_estimate[opens + 1:closes - 6] END AS salary_estimation_method
FROM (SELECT *, instr(salary_estimate, '(') AS opens, instr(salary_estimate, ')') AS closes FROM keyed_postings)
