WITH tenths AS (
    SELECT min(payment_method) AS payment_method, count(*) AS n, (2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS share
    FROM cafe_ledger GROUP BY lower(rtrim(cafe_ledger.payment_method, ' '))
)
SELECT payment_method, n AS total_method, concat(share // 10, '.' || nullif(share % 10, 0), ' %') AS percent_of_total FROM tenths
