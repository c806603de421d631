WITH months AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, round(fsum(total_spent), 8) AS sales
    FROM cafe_ledger WHERE month <> '2025-01' GROUP BY 1
), compared AS (
    SELECT *, nullif(avg(sales) OVER (), 0) AS mean, nullif(lag(sales) OVER (ORDER BY month), 0) AS previous FROM months
)
SELECT month, sales AS total_monthly_sales,
    concat(regexp_replace(round(100 * (sales - mean) / mean, 9)::DECIMAL(38, 9)::DECIMAL(38, 1)::VARCHAR, '\.0$', ''), ' %') AS avg_difference,
    concat(regexp_replace(round(100 * (sales - previous) / previous, 9)::DECIMAL(38, 9)::DECIMAL(38, 1)::VARCHAR, '\.0$', ''), ' %') AS monthly_change
FROM compared
