SELECT
    strftime(transaction_date, '%Y-%m') AS mes, count(*) AS total_aprovadas, sum(transaction_amount) AS valor_total
FROM $curated_transactions
WHERE transaction_status = 'approved'
GROUP BY mes
