-- uses: typed_transactions
WITH rewritten AS (
    SELECT *, trim(transaction_date, ' ') AS d,
        CASE
            WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') THEN d[1:10]
            WHEN regexp_full_match(d, '\d{4}/\d\d/\d\d') THEN replace(d, '/', '-')
            WHEN regexp_full_match(d, '\d\d/\d\d/\d{4}') THEN d[7:10] || '-' || d[4:5] || '-' || d[1:2]
            WHEN regexp_full_match(d, '\d{8}') THEN d[1:4] || '-' || d[5:6] || '-' || d[7:8]
        END AS iso,
        CASE WHEN iso >= '0001' THEN try_cast(iso AS DATE) END AS any_day
    FROM typed_transactions
)
SELECT transaction_id, qty AS quantity, unit AS price_per_unit, total AS total_spent, any_day AS transaction_date,
    list_filter([
        CASE WHEN qty IS NULL AND lower(rtrim(r.quantity, ' ')) NOT IN ('error', 'unknown') THEN 'quantity' END,
        CASE WHEN unit IS NULL AND lower(rtrim(r.price_per_unit, ' ')) NOT IN ('error', 'unknown') THEN 'price_per_unit' END,
        CASE WHEN total IS NULL AND lower(rtrim(r.total_spent, ' ')) NOT IN ('error', 'unknown') THEN 'total_spent' END,
        CASE WHEN any_day IS NULL AND known_date IS NOT NULL THEN 'transaction_date' END
    ], lambda failed: failed IS NOT NULL) AS failed_columns
FROM rewritten AS r
