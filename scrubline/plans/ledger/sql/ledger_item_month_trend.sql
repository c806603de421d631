-- uses: folded_orders
WITH months AS (
    SELECT month, min(date_trunc('month', transaction_date)) AS starts, item_key, count(*) AS orders, round(sum(amount), 2) AS cents
    FROM folded_orders WHERE month NOT IN ('undated', '2025-01') GROUP BY month, item_key
)
SELECT m.month, m.item_key, m.orders, m.cents::DOUBLE AS revenue,
    m.cents::DOUBLE / nullif(sum(m.cents) OVER (PARTITION BY m.month), 0) AS month_share,
    rank() OVER (PARTITION BY m.month ORDER BY m.cents DESC) AS revenue_rank,
    p.cents::DOUBLE AS previous_revenue, m.cents::DOUBLE / nullif(p.cents, 0) AS growth_factor
FROM months AS m LEFT JOIN months AS p ON p.item_key IS NOT DISTINCT FROM m.item_key AND p.starts + INTERVAL 1 MONTH = m.starts
