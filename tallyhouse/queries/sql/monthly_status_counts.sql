SELECT
    strftime(transaction_date, '%Y-%m') AS mes, $month_labels[month(transaction_date)] AS month_label,
    transaction_status, count(*) AS total
FROM $curated_transactions
GROUP BY ALL
