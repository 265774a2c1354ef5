SELECT
    r.transaction_id, r.customer_id, r.transaction_date, r.transaction_amount,
    a.transaction_id AS retry_id, a.transaction_date - r.transaction_date AS days_to_retry
FROM (FROM $curated_transactions WHERE transaction_status = 'rejected') r
LEFT JOIN $approved_trades a
    ON a.customer_id = r.customer_id
    AND a.transaction_type = r.transaction_type
    AND a.transaction_amount = r.transaction_amount
    AND (a.transaction_date, a.transaction_id) > (r.transaction_date, r.transaction_id)
    AND a.transaction_date - r.transaction_date <= 7
QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY a.transaction_date, a.transaction_id) = 1
