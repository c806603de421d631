-- uses: winning_changes
SELECT order_id, changes, change_id AS winning_change_id,
    CASE WHEN kind = 'delete' THEN 'deleted' WHEN id IS NOT NULL THEN 'updated' ELSE 'inserted' END AS order_state,
    CASE WHEN kind = 'upsert' THEN winning_changes.total_spent END AS total_spent, cafe_ledger.total_spent AS ledger_total
FROM winning_changes LEFT JOIN cafe_ledger ON id = order_id
