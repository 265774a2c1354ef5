SELECT
    transaction_id, transaction_date, transaction_type, qtty, price,
    round(units_held::DOUBLE * 100) / 100 AS estoque_acumulado,
    round(average_cost * 100) / 100 AS preco_medio
FROM $shared_ledger
