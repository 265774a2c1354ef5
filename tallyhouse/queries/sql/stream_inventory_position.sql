SELECT transaction_date, count(*) OVER (PARTITION BY transaction_date) AS movements, estoque_acumulado, preco_medio
FROM $inventory_cost_ledger
QUALIFY row_number() OVER (PARTITION BY transaction_date ORDER BY transaction_id DESC) = 1
