SELECT
    customer_id,
    last(customer_name ORDER BY transaction_date, transaction_id) FILTER (customer_name IS NOT NULL) AS customer_name,
    count(*) FILTER (transaction_status = 'approved') AS approved,
    count(*) FILTER (transaction_status = 'rejected') AS rejected,
    count(*) FILTER (transaction_status = 'pending') AS pending,
    sum(if(transaction_status = 'approved', transaction_amount, 0)) AS approved_amount,
    rejected / nullif(approved + rejected, 0) AS rejection_rate,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    max(max(transaction_date)) OVER () - last_date AS idle_days
FROM $curated_transactions
GROUP BY customer_id
