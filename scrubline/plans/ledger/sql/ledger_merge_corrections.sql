-- uses: winning_changes
SELECT *, 'kept' AS origin FROM cafe_ledger WHERE id NOT IN (SELECT order_id FROM winning_changes)
UNION ALL
SELECT order_id, item, item_price, quantity, total_spent, payment_method, location, transaction_date,
    CASE WHEN order_id IN (SELECT id FROM cafe_ledger) THEN 'updated' ELSE 'inserted' END
FROM winning_changes WHERE kind = 'upsert'
