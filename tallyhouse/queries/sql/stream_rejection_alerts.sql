SELECT
    customer_id, date_trunc('week', transaction_date)::DATE AS week_start, count(DISTINCT transaction_id) AS rejections,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM snapshot_rows
WHERE transaction_status = 'rejected'
GROUP BY customer_id, week_start
HAVING rejections >= 3
