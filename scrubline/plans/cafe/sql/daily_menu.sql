-- uses: typed_transactions
-- Each item's price in force on each day on which something is priced.
SELECT priced_on, lower(rtrim(item, ' ')) AS menu_item, first(price ORDER BY valid_from DESC, price_id DESC) AS menu_price
FROM (SELECT DISTINCT coalesce(real_day, DATE '2025-01-01') AS priced_on FROM typed_transactions)
JOIN menu_prices ON valid_from <= priced_on AND item IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
