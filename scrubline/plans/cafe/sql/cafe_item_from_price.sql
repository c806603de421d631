-- uses: typed_transactions, daily_menu
WITH unnamed AS (
    SELECT transaction_id, coalesce(paid_per_unit, unit) AS unit_price, coalesce(real_day, DATE '2025-01-01') AS sold_on
    FROM typed_transactions WHERE item_key IS NULL
), matched AS (
    SELECT transaction_id, unit_price, coalesce((
        SELECT list(menu_item ORDER BY menu_item) FROM daily_menu WHERE priced_on = sold_on AND abs(menu_price - unit_price) < 0.000001
    ), []) AS candidates
    FROM unnamed
)
SELECT *, CASE WHEN unit_price IS NULL THEN 'no_price' WHEN len(candidates) = 0 THEN 'no_match'
    WHEN len(candidates) = 1 THEN 'unique' ELSE 'ambiguous' END AS verdict
FROM matched
