-- uses: typed_transactions
WITH sheet AS (
    SELECT field_name, lower(rtrim(from_label, ' ')) AS label, arg_max(to_label, mapping_id) AS target
    FROM label_mappings WHERE to_label IS NOT NULL GROUP BY 1, 2
)
SELECT transaction_id, coalesce(i.target, known_item) AS item, coalesce(p.target, known_payment) AS payment_method,
    coalesce(l.target, known_location) AS location, list_count([i.target, p.target, l.target])::INTEGER AS mapped_cells
FROM typed_transactions
LEFT JOIN sheet AS i ON i.field_name = 'item' AND i.label = item_key
LEFT JOIN sheet AS p ON p.field_name = 'payment_method' AND p.label = lower(rtrim(known_payment, ' '))
LEFT JOIN sheet AS l ON l.field_name = 'location' AND l.label = lower(rtrim(known_location, ' '))
