SELECT
    line_no,
    CASE WHEN transaction_id NOT IN $missing_markers THEN transaction_id END AS transaction_id,
    CASE WHEN customer_id NOT IN $missing_markers THEN customer_id END AS customer_id,
    CASE WHEN transaction_date NOT IN $missing_markers THEN transaction_date END AS transaction_date,
    CASE WHEN transaction_amount NOT IN $missing_markers THEN transaction_amount END AS transaction_amount,
    CASE WHEN transaction_status NOT IN $missing_markers THEN transaction_status END AS transaction_status
FROM raw_headers
