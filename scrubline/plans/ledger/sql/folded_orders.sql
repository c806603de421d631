-- The ledger with folded labels, its month, and totals that add up exactly.
SELECT *, lower(rtrim(item, ' ')) AS item_key, lower(rtrim(location, ' ')) AS location_key,
    lower(rtrim(payment_method, ' ')) AS payment_key, coalesce(strftime(transaction_date, '%Y-%m'), 'undated') AS month,
    coalesce(total_spent, 0)::DECIMAL(38, 8) AS amount
FROM cafe_ledger
