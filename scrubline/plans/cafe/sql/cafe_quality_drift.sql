-- uses: typed_transactions
WITH rates AS (
    SELECT strftime(real_day, '%Y-%m') AS month, column_name, count(*) AS orders,
        count(*) FILTER (cell IS NULL OR lower(rtrim(cell, ' ')) IN ('error', 'unknown')) AS missing_cells,
        missing_cells / orders AS missing_rate
    FROM typed_transactions
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (item, quantity, price_per_unit, total_spent, payment_method, location))
    WHERE real_day IS NOT NULL GROUP BY 1, 2
)
SELECT *, median(missing_rate) OVER (PARTITION BY column_name) AS usual_rate,
    orders >= 30 AND missing_rate - usual_rate > 0.100001 AS alert
FROM rates
