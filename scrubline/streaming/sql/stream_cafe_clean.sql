-- uses: repaired_transactions
SELECT transaction_id, new_item, item_price, new_quantity, new_total_spent, new_payment_method, new_location, new_transaction_date
FROM repaired_transactions
