-- uses: repaired_transactions
WITH published AS (SELECT * FROM repaired_transactions WHERE published_day IS NOT NULL)
SELECT 'month' AS report, strftime(published_day, '%Y-%m') AS label, sum(new_total_spent) AS amount
FROM published WHERE label <> '2025-01' GROUP BY 2
UNION ALL SELECT 'item', lower(rtrim(new_item, ' ')), sum(new_total_spent) FROM published GROUP BY 2
UNION ALL SELECT 'location', lower(rtrim(new_location, ' ')), count(*) FROM published GROUP BY 2
UNION ALL SELECT 'payment_method', lower(rtrim(new_payment_method, ' ')), count(*) FROM published GROUP BY 2
