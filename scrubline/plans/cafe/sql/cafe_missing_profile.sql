-- uses: typed_transactions
WITH cells AS (
    SELECT column_name, lower(rtrim(cell, ' ')) AS folded,
        CASE WHEN cell IS NULL THEN 'null' WHEN folded IN ('error', 'unknown') THEN folded WHEN folded = '' THEN 'blank'
            WHEN CASE column_name WHEN 'quantity' THEN qty IS NULL WHEN 'price_per_unit' THEN unit IS NULL
                WHEN 'total_spent' THEN total IS NULL WHEN 'transaction_date' THEN real_day IS NULL END THEN 'unreadable'
            ELSE 'good' END AS kind
    FROM typed_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date))
)
SELECT column_name, count(kind) AS total_rows, count(*) FILTER (kind = 'null') AS null_cells,
    count(*) FILTER (kind = 'error') AS error_cells, count(*) FILTER (kind = 'unknown') AS unknown_cells,
    count(*) FILTER (kind = 'blank') AS blank_cells, count(*) FILTER (kind = 'unreadable') AS unreadable_cells,
    count(*) FILTER (kind = 'good') AS good_cells, count(DISTINCT folded) FILTER (kind = 'good') AS distinct_good
FROM unnest(['transaction_id', 'item', 'quantity', 'price_per_unit', 'total_spent', 'payment_method', 'location', 'transaction_date'])
    AS declared(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY 1
