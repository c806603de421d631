WITH tenths AS (
    SELECT min(location) AS location, count(*) AS n, (2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS share
    FROM cafe_ledger GROUP BY lower(rtrim(cafe_ledger.location, ' '))
)
SELECT location, n AS total_location, concat(share // 10, '.' || nullif(share % 10, 0), ' %') AS percent_of_total FROM tenths
