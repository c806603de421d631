-- uses: repaired_transactions
SELECT coalesce(strftime(published_day, '%Y-%m'), 'quarantined') AS month, count(*) AS orders,
    round(sum(if(total IS NOT NULL, amount, 0)), 2)::DOUBLE AS recorded_revenue,
    round(sum(if(total IS NULL, amount, 0)), 2)::DOUBLE AS imputed_revenue,
    round(sum(amount), 2)::DOUBLE AS revenue,
    count(*) FILTER (copy > 1) AS repeated_orders,
    round(sum(if(copy > 1, amount, 0)), 2)::DOUBLE AS repeated_revenue
FROM (
    SELECT *, new_total_spent::DECIMAL(38, 9) AS amount, row_number() OVER (
        PARTITION BY transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date
    ) AS copy
    FROM repaired_transactions
)
GROUP BY 1
