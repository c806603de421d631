-- uses: repaired_transactions
-- Orders of one date may be numbered in any order.
SELECT row_number() OVER (ORDER BY new_transaction_date) AS order_id,
    new_item, item_price, new_quantity, new_total_spent, new_payment_method, new_location, new_transaction_date
FROM repaired_transactions
