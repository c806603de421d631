-- Each step moves to the term's next occurrence; rest begins with the character before it.
WITH RECURSIVE occurrences AS (
    SELECT posting_id, skill, term, substr(' ' || wording || ' ', instr(wording, term)) AS rest
    FROM (SELECT posting_id, lower(job_description) AS wording FROM job_postings)
    JOIN (SELECT lower(trim(term, ' ')) AS term, skill FROM skill_terms) ON contains(wording, term)
    WHERE term <> '' AND skill IS NOT NULL
    UNION ALL
    SELECT posting_id, skill, term, substr(rest, instr(substr(rest, 3), term) + 1)
    FROM occurrences WHERE contains(substr(rest, 3), term)
)
SELECT posting_id, skill, count(DISTINCT length(rest)) AS mentions
FROM occurrences WHERE NOT regexp_matches(rest[1] || rest[length(term) + 2], '[a-z0-9]')
GROUP BY 1, 2
