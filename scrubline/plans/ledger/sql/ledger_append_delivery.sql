-- uses: typed_transactions
SELECT (SELECT coalesce(max(id), 0) FROM cafe_ledger) + row_number() OVER (ORDER BY first_day, transaction_id) AS id,
    transaction_id, first_day AS transaction_date
FROM (
    SELECT transaction_id, coalesce(min(real_day), DATE '2025-01-01') AS first_day
    FROM typed_transactions WHERE transaction_id IS NOT NULL GROUP BY 1
)
