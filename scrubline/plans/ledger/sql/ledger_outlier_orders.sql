-- uses: folded_orders
WITH quartiles AS (
    SELECT item_key AS label, list(total_spent ORDER BY total_spent) AS totals,
        totals[ceil(count(*) / 4)::BIGINT] AS q1, totals[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM folded_orders WHERE total_spent IS NOT NULL GROUP BY 1 HAVING count(*) >= 20
)
SELECT id, item_key, total_spent, q1, q3,
    CASE WHEN total_spent < q1 - 3 * (q3 - q1) - 0.001 THEN 'low' WHEN total_spent > q3 + 3 * (q3 - q1) + 0.001 THEN 'high' END AS side
FROM folded_orders JOIN (SELECT label, q1, q3 FROM quartiles) ON label IS NOT DISTINCT FROM item_key
WHERE side IS NOT NULL
