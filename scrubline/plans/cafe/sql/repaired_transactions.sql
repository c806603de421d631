-- uses: typed_transactions, staple_prices, price_names
SELECT priced.*,
    coalesce(price_name, known_item) AS new_item,
    coalesce(qty, total / nullif(item_price, 0), 1) AS new_quantity,
    coalesce(total, item_price * coalesce(qty, 1)) AS new_total_spent,
    coalesce(known_payment, 'N/A') AS new_payment_method,
    coalesce(known_location, 'N/A') AS new_location,
    coalesce(known_date, '2025-01-01') AS new_transaction_date,
    CASE WHEN known_date IS NULL THEN DATE '2025-01-01' ELSE real_day END AS published_day
FROM (
    SELECT *, coalesce(staple_price, paid_per_unit, unit, 2.9) AS item_price
    FROM typed_transactions LEFT JOIN staple_prices ON staple = item_key
) AS priced
LEFT JOIN price_names ON price_text = coalesce(item_key, printf('%g', item_price))
