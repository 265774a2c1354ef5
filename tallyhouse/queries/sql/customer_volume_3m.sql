WITH curated AS $curated_transactions
SELECT customer_id, customer_name, count(*) AS total_transacoes, sum(transaction_amount) AS volume_total
FROM curated
WHERE transaction_status = 'approved'
    AND transaction_date >= (SELECT max(transaction_date) - INTERVAL 3 MONTH FROM curated)
GROUP BY customer_id, customer_name
