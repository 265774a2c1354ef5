SELECT
    transaction_id, min(transaction_id) OVER same_booking AS original_id,
    customer_id, transaction_date, transaction_amount, count(*) OVER same_booking AS group_size
FROM $approved_trades
WINDOW same_booking AS (PARTITION BY customer_id, transaction_date, transaction_amount, transaction_type, qtty, price)
QUALIFY transaction_id <> original_id
