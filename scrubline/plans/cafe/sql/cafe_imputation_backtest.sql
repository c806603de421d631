-- uses: typed_transactions, price_names
WITH outcomes AS (
    SELECT coalesce(price_name, 'none') AS inferred_item, item_key, count(*) AS n,
        CASE inferred_item WHEN 'JuORCa' THEN item_key IN ('juorca', 'juice', 'cake')
            WHEN 'SmORSa' THEN item_key IN ('smorsa', 'smoothie', 'sandwich')
            WHEN 'AVGpro' THEN false WHEN 'none' THEN false ELSE item_key = lower(inferred_item) END AS correct
    FROM typed_transactions LEFT JOIN price_names ON price_text = printf('%g', coalesce(paid_per_unit, unit, 2.9))
    WHERE item_key IS NOT NULL GROUP BY 1, 2
)
SELECT inferred_item, sum(n)::BIGINT AS orders, sum(n * correct::INTEGER)::BIGINT AS correct_orders,
    correct_orders / orders AS accuracy, first(item_key ORDER BY n DESC, item_key) FILTER (NOT correct) AS top_wrong_item
FROM outcomes GROUP BY 1
