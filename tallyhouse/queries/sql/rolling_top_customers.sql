SELECT
    mes,
    row_number() OVER (PARTITION BY mes ORDER BY round(sum(transaction_amount), 2) DESC, customer_id) AS rank,
    customer_id, count(*) AS total_transacoes, sum(transaction_amount) AS volume_total
FROM $month_anchors
JOIN $approved_trades ON transaction_date BETWEEN anchor_date - INTERVAL 3 MONTH AND anchor_date
GROUP BY mes, customer_id
QUALIFY rank <= 10
