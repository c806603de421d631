-- uses: repaired_transactions
SELECT CASE WHEN staple_price IS NOT NULL THEN 'menu' WHEN paid_per_unit IS NOT NULL THEN 'ratio'
        WHEN unit IS NOT NULL THEN 'recorded' ELSE 'fallback' END AS price_source,
    CASE WHEN qty IS NOT NULL THEN 'recorded' WHEN total IS NOT NULL AND item_price <> 0 THEN 'derived' ELSE 'default' END AS quantity_source,
    CASE WHEN total IS NOT NULL THEN 'recorded' ELSE 'derived' END AS total_source,
    count(*) AS orders, count(*) / (SELECT count(*) FROM cafe_transactions) AS share_of_orders,
    round(sum(new_total_spent::DECIMAL(38, 9)), 2)::DOUBLE AS revenue
FROM repaired_transactions GROUP BY 1, 2, 3
