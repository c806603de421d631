-- uses: judged_lines
SELECT line_id, status, f[1] AS transaction_id, f[2] AS item, f[3] AS quantity, f[4] AS price_per_unit,
    f[5] AS total_spent, f[6] AS payment_method, f[7] AS location, f[8] AS transaction_date
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS f FROM judged_lines)
