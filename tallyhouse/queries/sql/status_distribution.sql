SELECT transaction_status, count(*) AS total, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM $curated_transactions
GROUP BY transaction_status
