-- uses: typed_transactions
WITH folded AS (
    SELECT transaction_id, qty, item_key, lower(rtrim(known_payment, ' ')) AS payment, lower(rtrim(known_location, ' ')) AS place
    FROM typed_transactions
), usual AS (
    SELECT place, first(payment ORDER BY n DESC, payment) AS usual_payment
    FROM (SELECT place, payment, count(*) AS n FROM folded WHERE payment IS NOT NULL GROUP BY 1, 2) GROUP BY 1
)
SELECT transaction_id,
    coalesce(qty, usual_qty, (SELECT median(qty) FROM folded), 1) AS quantity,
    coalesce(payment, usual_payment,
        (SELECT payment FROM folded WHERE payment IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'n/a') AS payment_method,
    qty IS NULL AS quantity_imputed, payment IS NULL AS payment_imputed
FROM folded
LEFT JOIN (SELECT item_key, median(qty) AS usual_qty FROM folded GROUP BY 1) USING (item_key)
LEFT JOIN usual USING (place)
