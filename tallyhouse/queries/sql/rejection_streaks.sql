WITH decided AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS step,
        row_number() OVER (PARTITION BY customer_id, transaction_status ORDER BY transaction_date, transaction_id)
            AS step_in_status,
        count(*) OVER (PARTITION BY customer_id) AS steps
    FROM $curated_transactions
    WHERE transaction_status <> 'pending'
)
SELECT
    customer_id, arg_min(transaction_id, step) AS first_transaction_id,
    min(transaction_date) AS start_date, max(transaction_date) AS end_date,
    count(*) AS rejections, sum(transaction_amount) AS amount, max(step) = max(steps) AS still_open
FROM decided
WHERE transaction_status = 'rejected'
GROUP BY customer_id, step - step_in_status
HAVING count(*) >= 3
