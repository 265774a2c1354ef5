SELECT
    customer_id, transaction_id, transaction_date, transaction_type, qtty, price,
    count(*) OVER (PARTITION BY customer_id) - 1 AS later_movements
FROM $approved_trades
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) = 1
