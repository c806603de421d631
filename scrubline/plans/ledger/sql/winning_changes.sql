-- Each order's latest valid change, and how many valid ones it has.
SELECT *, lower(rtrim(change_type, ' ')) AS kind, count(DISTINCT change_id) OVER (PARTITION BY order_id) AS changes
FROM cafe_corrections
WHERE order_id IS NOT NULL AND changed_at IS NOT NULL AND kind IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
