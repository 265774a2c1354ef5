-- Approved count and volume per customer id and name in the last three months of data.
SELECT customer_id, customer_name, count(*) AS total_transacoes, sum(transaction_amount) AS volume_total
FROM {namespace}.v_transactions
WHERE transaction_status = 'approved'
    AND transaction_date >= (SELECT add_months(max(transaction_date), -3) FROM {namespace}.v_transactions)
GROUP BY ALL
