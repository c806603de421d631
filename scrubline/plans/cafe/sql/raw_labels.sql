-- How many orders carry each folded label.
SELECT field_name, lower(rtrim(cell, ' ')) AS label, count(*) AS orders
FROM cafe_transactions UNPIVOT (cell FOR field_name IN (item, payment_method, location))
WHERE label NOT IN ('error', 'unknown')
GROUP BY 1, 2
