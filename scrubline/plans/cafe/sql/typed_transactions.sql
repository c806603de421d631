-- The raw rows with their amounts and day typed, and their labels free of placeholders.
SELECT *,
    CASE WHEN regexp_full_match(quantity, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN try_cast(quantity AS DOUBLE) END AS qty,
    CASE WHEN regexp_full_match(price_per_unit, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN try_cast(price_per_unit AS DOUBLE) END AS unit,
    CASE WHEN regexp_full_match(total_spent, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN try_cast(total_spent AS DOUBLE) END AS total,
    CASE WHEN regexp_full_match(transaction_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(transaction_date, ' ') >= '0001'
        THEN try_cast(trim(transaction_date, ' ') AS DATE) END AS real_day,
    total / nullif(qty, 0) AS paid_per_unit,
    CASE WHEN lower(rtrim(item, ' ')) NOT IN ('error', 'unknown') THEN item END AS known_item,
    CASE WHEN lower(rtrim(payment_method, ' ')) NOT IN ('error', 'unknown') THEN payment_method END AS known_payment,
    CASE WHEN lower(rtrim(location, ' ')) NOT IN ('error', 'unknown') THEN location END AS known_location,
    CASE WHEN lower(rtrim(transaction_date, ' ')) NOT IN ('error', 'unknown') THEN transaction_date END AS known_date,
    lower(rtrim(known_item, ' ')) AS item_key
FROM cafe_transactions
