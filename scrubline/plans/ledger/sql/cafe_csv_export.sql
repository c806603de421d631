-- uses: folded_orders
SELECT month, count(*) AS orders, min(id) AS first_id, max(id) AS last_id, sum(amount)::DOUBLE AS revenue,
    3 * count(*) - count(item) - count(payment_method) - count(location) AS null_labels,
    count(*) FILTER (item = '') + count(*) FILTER (payment_method = '') + count(*) FILTER (location = '') AS empty_labels,
    sum(length(concat(item, payment_method, location)))::BIGINT AS label_chars
FROM folded_orders GROUP BY 1
