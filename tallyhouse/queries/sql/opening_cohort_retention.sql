WITH members AS (
    SELECT
        customer_id, date_trunc('month', transaction_date) AS opened,
        count(*) OVER (PARTITION BY opened) AS cohort_size
    FROM $opening_transactions
)
SELECT
    strftime(opened, '%Y-%m') AS cohort, date_diff('month', opened, transaction_date) AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    sum(transaction_amount) AS amount
FROM $approved_trades JOIN members USING (customer_id)
GROUP BY cohort, months_since, cohort_size
