SELECT strftime(transaction_date, '%Y-%m') AS mes, max(transaction_date) AS anchor_date
FROM $curated_transactions
GROUP BY mes
