-- uses: folded_orders
SELECT coalesce(nullif(concat_ws(',', CASE grouping(item_key) WHEN 0 THEN 'item' END, CASE grouping(location_key) WHEN 0 THEN 'location' END,
        CASE grouping(payment_key) WHEN 0 THEN 'payment_method' END), ''), 'all') AS grouped_by,
    item_key AS item, location_key AS location, payment_key AS payment_method, count(*) AS orders,
    round(sum(amount), 2)::DOUBLE AS revenue, count(*) / (SELECT count(*) FROM cafe_ledger) AS share_of_orders
FROM folded_orders GROUP BY CUBE (item_key, location_key, payment_key) HAVING count(*) > 0
