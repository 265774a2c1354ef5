SELECT * FROM $approved_trades
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) > 1
