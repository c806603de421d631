-- uses: repaired_transactions
SELECT transaction_id, 'item' AS column_name, item AS raw_value, new_item AS new_text, NULL::DOUBLE AS new_number
FROM repaired_transactions WHERE item IS DISTINCT FROM new_item
UNION ALL SELECT transaction_id, 'quantity', quantity, NULL, new_quantity FROM repaired_transactions WHERE qty IS NULL
UNION ALL SELECT transaction_id, 'price_per_unit', price_per_unit, NULL, item_price
FROM repaired_transactions WHERE unit IS NULL OR abs(unit - item_price) > 0.000001
UNION ALL SELECT transaction_id, 'total_spent', total_spent, NULL, new_total_spent FROM repaired_transactions WHERE total IS NULL
UNION ALL SELECT transaction_id, 'payment_method', payment_method, 'N/A', NULL FROM repaired_transactions WHERE known_payment IS NULL
UNION ALL SELECT transaction_id, 'location', location, 'N/A', NULL FROM repaired_transactions WHERE known_location IS NULL
UNION ALL SELECT transaction_id, 'transaction_date', transaction_date, '2025-01-01', NULL FROM repaired_transactions WHERE known_date IS NULL
