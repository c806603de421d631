-- uses: typed_transactions
SELECT transaction_id, item, qty * unit AS expected_total, total AS total_spent,
    CASE WHEN qty = 0 THEN 'zero_quantity' WHEN total = 0 THEN 'zero_total'
        WHEN least(abs(total - 10 * expected_total), abs(total - 100 * expected_total)) <= 0.005 THEN 'decimal_slip'
        WHEN abs(total) < abs(expected_total) THEN 'undercharged' ELSE 'overcharged' END AS kind
FROM typed_transactions WHERE abs(total - qty * unit) > 0.005
