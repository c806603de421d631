-- uses: winning_changes, ledger_merge_corrections
WITH both_states AS (
    SELECT id, transaction_date, total_spent, false AS restated FROM cafe_ledger
    UNION ALL SELECT id, transaction_date, total_spent, true FROM ledger_merge_corrections
)
SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'undated') AS month,
    count(*) FILTER (NOT restated) AS orders_before, count(*) FILTER (restated) AS orders_after,
    round(coalesce(sum(total_spent::DECIMAL(38, 8)) FILTER (NOT restated), 0), 2)::DOUBLE AS revenue_before,
    round(coalesce(sum(total_spent::DECIMAL(38, 8)) FILTER (restated), 0), 2)::DOUBLE AS revenue_after
FROM both_states GROUP BY 1
HAVING bool_or(id IN (SELECT order_id FROM winning_changes))
