-- uses: folded_orders
WITH dated AS (SELECT * FROM folded_orders WHERE transaction_date <> DATE '2025-01-01'),
calendar AS (
    SELECT location_key, unnest((SELECT generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY) FROM dated))::DATE AS order_day
    FROM (SELECT DISTINCT location_key FROM dated)
), days AS (
    SELECT c.location_key, order_day, count(id) AS orders, round(coalesce(sum(amount), 0), 2) AS cents
    FROM calendar AS c LEFT JOIN dated AS d ON d.location_key IS NOT DISTINCT FROM c.location_key AND transaction_date = order_day
    GROUP BY 1, 2
)
SELECT location_key, order_day, orders, cents::DOUBLE AS revenue, (sum(cents) OVER seven)::DOUBLE AS week_revenue,
    week_revenue / count(*) OVER seven AS week_mean,
    (sum(cents) OVER (PARTITION BY location_key, date_trunc('month', order_day) ORDER BY order_day))::DOUBLE AS month_to_date
FROM days WINDOW seven AS (PARTITION BY location_key ORDER BY order_day ROWS 6 PRECEDING)
