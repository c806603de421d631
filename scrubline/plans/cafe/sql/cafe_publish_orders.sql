-- uses: repaired_transactions
SELECT strftime(published_day, '%Y-%m') AS month, count(*) AS orders, min(id) AS first_id, max(id) AS last_id, sum(new_total_spent) AS revenue
FROM (SELECT *, row_number() OVER (ORDER BY published_day) AS id FROM repaired_transactions WHERE published_day IS NOT NULL)
GROUP BY 1
