WITH offenders AS (
    SELECT
        list(id) FILTER (item_price IS NULL) AS null_item_price,
        list(id) FILTER (quantity IS NULL) AS null_quantity,
        list(id) FILTER (total_spent IS NULL) AS null_total_spent,
        list(id) FILTER (payment_method IS NULL) AS null_payment_method,
        list(id) FILTER (location IS NULL) AS null_location,
        list(id) FILTER (transaction_date IS NULL) AS null_transaction_date,
        list(id) FILTER (lower(rtrim(item, ' ')) IN ('error', 'unknown', '')) AS placeholder_item,
        list(id) FILTER (lower(rtrim(payment_method, ' ')) IN ('error', 'unknown', '')) AS placeholder_payment_method,
        list(id) FILTER (lower(rtrim(location, ' ')) IN ('error', 'unknown', '')) AS placeholder_location,
        list(id) FILTER (item_price <= 0) AS price_not_positive,
        list(id) FILTER (quantity <> floor(quantity)) AS fractional_quantity,
        list(id) FILTER (quantity * total_spent < 0) AS opposite_signs,
        list(id) FILTER (abs(total_spent - item_price * quantity) > 0.005) AS total_off_price
    FROM cafe_ledger
)
SELECT check_name, coalesce(len(ids), 0) AS violations, list_min(ids) AS example
FROM offenders UNPIVOT INCLUDE NULLS (ids FOR check_name IN (COLUMNS(*)))
UNION ALL SELECT 'repeated_id', count(*) - count(DISTINCT id), NULL FROM cafe_ledger
UNION ALL SELECT 'skipped_id', coalesce(max(id) - min(id) + 1 - count(DISTINCT id), 0), NULL FROM cafe_ledger
