WITH items AS (
    SELECT min(item) AS item, fsum(quantity) AS item_quantity, fsum(total_spent) AS item_total_sales,
        100 * item_total_sales / nullif(round(sum(item_total_sales) OVER (), 8), 0) AS share
    FROM cafe_ledger GROUP BY lower(rtrim(cafe_ledger.item, ' '))
)
SELECT * EXCLUDE (share),
    concat(regexp_replace(share::DECIMAL(38, 9)::DECIMAL(38, 1)::VARCHAR, '\.0$', ''), ' %') AS percentage_of_total
FROM items ORDER BY item_total_sales DESC NULLS LAST
