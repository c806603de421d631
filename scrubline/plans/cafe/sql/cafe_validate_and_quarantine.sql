-- uses: typed_transactions
WITH contested AS (
    SELECT transaction_id, true AS is_contested FROM (SELECT DISTINCT * FROM cafe_transactions) GROUP BY 1 HAVING count(*) > 1
)
SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
    concat_ws(',',
        CASE WHEN coalesce(lower(rtrim(transaction_id, ' ')), '') IN ('', 'error', 'unknown') THEN 'no_id'
            WHEN is_contested THEN 'conflicting_id' END,
        CASE WHEN qty IS NULL AND lower(rtrim(quantity, ' ')) NOT IN ('error', 'unknown') THEN 'bad_quantity' END,
        CASE WHEN unit IS NULL AND lower(rtrim(price_per_unit, ' ')) NOT IN ('error', 'unknown') THEN 'bad_price' END,
        CASE WHEN total IS NULL AND lower(rtrim(total_spent, ' ')) NOT IN ('error', 'unknown') THEN 'bad_total' END,
        CASE WHEN qty < 0 OR unit < 0 OR total < 0 THEN 'negative_amount' END,
        CASE WHEN real_day IS NULL AND known_date IS NOT NULL THEN 'bad_date' END
    ) AS reasons
FROM typed_transactions LEFT JOIN contested USING (transaction_id)
WHERE reasons <> ''
