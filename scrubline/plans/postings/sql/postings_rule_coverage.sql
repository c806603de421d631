-- uses: rule_matches
SELECT rule_id, coalesce(sum(n), 0)::BIGINT AS matched, coalesce(sum(n) FILTER (winner = rule_id), 0)::BIGINT AS won,
    CASE WHEN (priority IS NOT NULL AND tag IS NOT NULL AND keyword <> '' AND field_name IN ('job_title', 'job_description')) IS NOT TRUE
        THEN 'unusable' WHEN matched = 0 THEN 'dead' WHEN won = 0 THEN 'shadowed' ELSE 'active' END AS status,
    first(winner ORDER BY n DESC, winner) FILTER (winner <> rule_id) AS beaten_by
FROM keyword_rules LEFT JOIN (SELECT rule_id, winner, count(*) AS n FROM rule_matches GROUP BY 1, 2) USING (rule_id)
GROUP BY rule_id, priority, tag, keyword, field_name
