WITH votes AS (
    SELECT transaction_id, name, CASE WHEN lower(rtrim(cell, ' ')) NOT IN ('error', 'unknown') THEN cell END AS vote, count(*) AS n
    FROM cafe_transactions
    UNPIVOT INCLUDE NULLS (cell FOR name IN (item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date))
    WHERE lower(rtrim(transaction_id, ' ')) NOT IN ('', 'error', 'unknown')
    GROUP BY ALL
), winners AS (
    SELECT transaction_id, name, first(vote ORDER BY vote IS NULL, n DESC, vote) AS winner, sum(n) AS n, count(vote) AS choices
    FROM votes GROUP BY 1, 2
)
SELECT transaction_id,
    max(winner) FILTER (name = 'item') AS item,
    max(winner) FILTER (name = 'quantity') AS quantity,
    max(winner) FILTER (name = 'price_per_unit') AS price_per_unit,
    max(winner) FILTER (name = 'total_spent') AS total_spent,
    max(winner) FILTER (name = 'payment_method') AS payment_method,
    max(winner) FILTER (name = 'location') AS location,
    max(winner) FILTER (name = 'transaction_date') AS transaction_date,
    max(n)::BIGINT AS copies, (count(*) FILTER (choices > 1))::INTEGER AS conflicts
FROM winners GROUP BY 1
