-- uses: repaired_transactions
SELECT strftime(real_day, '%Y-%m') AS month, count(*) AS orders, count(*) - count(total) AS imputed_orders, sum(new_total_spent) AS revenue
FROM (SELECT DISTINCT * FROM repaired_transactions) WHERE month <> '2025-01' GROUP BY 1
