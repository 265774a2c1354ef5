WITH first_headers AS (
    SELECT * FROM $parsed_headers
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1
)
SELECT
    transaction_id, customer_id, transaction_date, transaction_amount, transaction_status,
    transaction_type, qtty, price, customer_name, customer_email
FROM first_headers
JOIN $first_details USING (transaction_id)
LEFT JOIN $customer_master USING (customer_id)
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
    AND transaction_status IN ('approved', 'rejected', 'pending') AND transaction_type IN ('buy', 'sell')
    AND transaction_amount > 0 AND qtty > 0 AND price > 0
