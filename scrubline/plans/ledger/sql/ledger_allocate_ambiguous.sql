-- uses: folded_orders
WITH places AS (
    SELECT month, own, count(*) FILTER (item_key = own) AS own_orders, count(*) FILTER (item_key = other) AS other_orders,
        count(*) FILTER (item_key = pair) AS open_orders, coalesce(sum(amount) FILTER (item_key = own), 0) AS named,
        coalesce(sum(amount) FILTER (item_key = pair), 0)::DOUBLE AS open_revenue
    FROM folded_orders
    JOIN (VALUES ('juice', 'cake', 'juorca'), ('cake', 'juice', 'juorca'), ('smoothie', 'sandwich', 'smorsa'), ('sandwich', 'smoothie', 'smorsa'))
        AS pairs(own, other, pair) ON item_key IN (own, other, pair)
    GROUP BY month, own, location_key
)
SELECT month, own AS item, round(sum(named), 2)::DOUBLE AS named_revenue,
    sum(open_revenue * coalesce(own_orders / nullif(own_orders + other_orders, 0), 0.5)) AS allocated_revenue
FROM places GROUP BY 1, 2 HAVING sum(own_orders + open_orders) > 0
