-- uses: typed_transactions, daily_menu
SELECT transaction_id, item, t.priced_on, coalesce(menu_price, paid_per_unit, unit, mean_price, 2.9) AS item_price,
    CASE WHEN menu_price IS NOT NULL THEN 'menu' WHEN paid_per_unit IS NOT NULL THEN 'ratio' WHEN unit IS NOT NULL THEN 'recorded'
        WHEN mean_price IS NOT NULL THEN 'menu_mean' ELSE 'default' END AS price_source
FROM (SELECT *, coalesce(real_day, DATE '2025-01-01') AS priced_on FROM typed_transactions) AS t
LEFT JOIN daily_menu AS m ON m.priced_on = t.priced_on AND menu_item = item_key
LEFT JOIN (SELECT priced_on, avg(menu_price) AS mean_price FROM daily_menu GROUP BY 1) AS means ON means.priced_on = t.priced_on
