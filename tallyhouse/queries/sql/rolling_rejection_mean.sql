SELECT
    mes, anchor_date,
    count(transaction_id) AS rejections,
    count(DISTINCT strftime(transaction_date, '%Y-%m')) AS months_counted,
    round(rejections / nullif(months_counted, 0), 2) AS media_rejeicoes_por_mes
FROM $month_anchors
LEFT JOIN (FROM $curated_transactions WHERE transaction_status = 'rejected')
    ON transaction_date BETWEEN anchor_date - INTERVAL 1 YEAR AND anchor_date
GROUP BY mes, anchor_date
