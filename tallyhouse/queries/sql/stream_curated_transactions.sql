SELECT
    transaction_id, customer_id, transaction_date, transaction_amount, transaction_status,
    transaction_type, qtty, price, customer_name, customer_email, qtty * price AS total_value, run_at
FROM snapshot_rows
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, run_at) = 1
