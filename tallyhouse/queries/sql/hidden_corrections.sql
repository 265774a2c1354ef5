SELECT
    transaction_id,
    [field FOR field IN [
        if(c.customer_id <> l.customer_id, 'customer_id', NULL),
        if(c.transaction_date <> l.transaction_date, 'transaction_date', NULL),
        if(c.transaction_amount <> l.transaction_amount, 'transaction_amount', NULL),
        if(c.transaction_status <> l.transaction_status, 'transaction_status', NULL),
        if(c.transaction_type <> l.transaction_type, 'transaction_type', NULL),
        if(c.qtty <> l.qtty, 'qtty', NULL),
        if(c.price <> l.price, 'price', NULL)
    ] IF field IS NOT NULL] AS changed_fields,
    c.transaction_status AS curated_status, l.transaction_status AS latest_status,
    c.transaction_amount AS curated_amount, l.transaction_amount AS latest_amount, l.last_run_at AS latest_run_at
FROM $curated_transactions c JOIN $upsert_latest_transactions l USING (transaction_id)
WHERE len(changed_fields) > 0
