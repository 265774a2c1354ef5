WITH judged AS (
    SELECT h.line_no, CASE
        WHEN h.transaction_id IS NULL THEN 'missing_id'
        WHEN d.transaction_id IS NULL THEN 'no_detail'
        WHEN row_number() OVER (PARTITION BY h.transaction_id ORDER BY h.line_no) > 1 THEN 'duplicate'
        WHEN customer_id IS NULL OR transaction_date IS NULL OR transaction_amount IS NULL
            OR transaction_status IS NULL OR transaction_type IS NULL OR qtty IS NULL OR price IS NULL
            THEN 'missing_value'
        WHEN transaction_status NOT IN ('approved', 'rejected', 'pending') THEN 'bad_status'
        WHEN transaction_type NOT IN ('buy', 'sell') THEN 'bad_type'
        WHEN least(transaction_amount, qtty, price) <= 0 THEN 'not_positive'
    END AS reason
    FROM $parsed_headers h
    LEFT JOIN $first_details d ON h.transaction_id = d.transaction_id
)
SELECT line_no, transaction_id, reason
FROM judged JOIN raw_headers USING (line_no)
WHERE reason IS NOT NULL
