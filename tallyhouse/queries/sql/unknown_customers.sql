SELECT
    customer_id, count(*) AS transactions, sum(transaction_amount) AS amount,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM $clean_transactions
ANTI JOIN $parsed_customers USING (customer_id)
GROUP BY customer_id
