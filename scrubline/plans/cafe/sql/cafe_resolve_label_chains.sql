-- uses: raw_labels
WITH RECURSIVE moves AS (
    SELECT field_name, lower(rtrim(from_label, ' ')) AS source, arg_max(lower(rtrim(to_label, ' ')), mapping_id) AS target
    FROM label_mappings WHERE to_label IS NOT NULL GROUP BY 1, 2 HAVING source <> target
), walk AS (
    SELECT field_name, label, orders, label AS reached, 0 AS steps FROM raw_labels
    UNION ALL
    SELECT walk.field_name, label, orders, target, steps + 1
    FROM walk JOIN moves ON moves.field_name = walk.field_name AND source = reached
    WHERE steps <= (SELECT count(*) FROM moves)
), ends AS (
    SELECT field_name, label, orders, arg_max(reached, steps) AS last_label, max(steps) AS length,
        max(steps) > (SELECT count(*) FROM moves) AS in_cycle
    FROM walk GROUP BY 1, 2, 3
)
SELECT field_name, label, orders, CASE WHEN NOT in_cycle THEN last_label END AS final_label,
    CASE WHEN NOT in_cycle THEN length END AS hops, in_cycle
FROM ends
