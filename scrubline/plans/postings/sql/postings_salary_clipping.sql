-- uses: keyed_postings
WITH RECURSIVE passes AS (
    SELECT CASE WHEN coalesce(lower(rtrim(sector, ' ')), '') IN ('', '-1', 'unknown') THEN 'n/a' ELSE lower(rtrim(sector, ' ')) END AS sector_key,
        0 AS pass, list(midpoint) AS remaining
    FROM keyed_postings WHERE midpoint IS NOT NULL GROUP BY 1
    UNION ALL
    SELECT sector_key, pass + 1, list_filter(remaining, lambda pay: abs(pay - mean) <= 3 * spread + 0.000001) AS near
    FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS spread FROM passes)
    WHERE len(near) < len(remaining)
)
SELECT sector_key, max(len(remaining)) AS salaries, min(len(remaining)) AS kept, max(pass) AS rounds,
    arg_max(list_avg(remaining), pass) AS mean_salary, max(list_min(remaining)) AS lowest_kept, min(list_max(remaining)) AS highest_kept
FROM passes GROUP BY 1
