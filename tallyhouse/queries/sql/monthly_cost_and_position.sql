SELECT
    strftime(transaction_date, '%Y-%m') AS mes, $month_labels[month(transaction_date)] AS month_label,
    preco_medio, estoque_acumulado
FROM $inventory_cost_ledger
QUALIFY row_number() OVER (PARTITION BY mes ORDER BY transaction_date DESC, transaction_id DESC) = 1
