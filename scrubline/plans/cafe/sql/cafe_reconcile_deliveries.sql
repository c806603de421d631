WITH deliveries AS (
    SELECT true AS is_old, * FROM cafe_transactions
    UNION ALL BY NAME SELECT false AS is_old, * EXCLUDE (record_id, till) FROM cafe_redelivery
), cells AS (
    SELECT *, lower(rtrim(cell, ' ')) AS folded, trim(cell, ' ') AS trimmed
    FROM deliveries
    UNPIVOT INCLUDE NULLS (cell FOR name IN (item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date))
    WHERE lower(rtrim(transaction_id, ' ')) NOT IN ('', 'error', 'unknown')
), meanings AS (
    SELECT *, coalesce(
        CASE WHEN name IN ('quantity', 'price_per_unit', 'total_spent') AND regexp_full_match(trimmed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN if(try_cast(cell AS DOUBLE) = 0, '0', try_cast(cell AS DOUBLE)::VARCHAR) END,
        CASE WHEN name = 'transaction_date' AND NOT regexp_matches(trimmed, '^0000|/0000')
            AND regexp_full_match(trimmed, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d{8}')
            THEN try_strptime(trimmed, ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d', '%Y%m%d', '%Y-%m-%d %H:%M:%S'])::DATE::VARCHAR END,
        CASE WHEN folded NOT IN ('', 'error', 'unknown') THEN 'text ' || folded END
    ) AS meaning
    FROM cells
), sets AS (
    SELECT transaction_id, name, count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies,
        list_position(['item', 'quantity', 'price_per_unit', 'total_spent', 'payment_method', 'location', 'transaction_date'], name) AS place,
        list_sort(list_distinct(list(if(is_old, meaning, NULL)))) AS before,
        list_sort(list_distinct(list(if(is_old, NULL, meaning)))) AS after
    FROM meanings GROUP BY 1, 2
), lists AS (
    SELECT transaction_id, old_copies, new_copies,
        coalesce(list(name ORDER BY place) FILTER (before <> [] AND after <> [] AND before <> after), []) AS changed_columns,
        coalesce(list(name ORDER BY place) FILTER (old_copies > 0 AND before = [] AND after <> []), []) AS recovered_columns,
        coalesce(list(name ORDER BY place) FILTER (new_copies > 0 AND before <> [] AND after = []), []) AS lost_columns
    FROM sets GROUP BY 1, 2, 3
)
SELECT transaction_id,
    CASE WHEN new_copies = 0 THEN 'only_old' WHEN old_copies = 0 THEN 'only_new' WHEN changed_columns <> [] THEN 'changed'
        WHEN recovered_columns <> [] THEN 'recovered' WHEN lost_columns <> [] THEN 'lost' ELSE 'same' END AS status,
    * EXCLUDE (transaction_id)
FROM lists
