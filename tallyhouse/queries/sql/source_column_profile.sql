WITH cells AS (
    SELECT
        'raw_headers' AS table_name,
        unnest(['transaction_id', 'customer_id', 'transaction_date', 'transaction_amount', 'transaction_status'])
            AS column_name,
        unnest([t.transaction_id, t.customer_id, t.transaction_date, t.transaction_amount, t.transaction_status])
            AS text,
        unnest([
            true, true, p.transaction_date IS NOT NULL, p.transaction_amount > 0,
            p.transaction_status IN ('approved', 'rejected', 'pending')
        ]) AS valid
    FROM $header_texts t JOIN $parsed_headers p USING (line_no)
    UNION ALL
    SELECT
        'raw_details',
        unnest(['transaction_id', 'transaction_type', 'qtty', 'price']),
        unnest([t.transaction_id, t.transaction_type, t.qtty, t.price]),
        unnest([true, p.transaction_type IN ('buy', 'sell'), p.qtty > 0, p.price > 0])
    FROM $detail_texts t JOIN $parsed_details p USING (line_no)
    UNION ALL
    SELECT
        'raw_customers',
        unnest(['customer_id', 'customer_name', 'customer_email']),
        unnest([customer_id, customer_name, customer_email]),
        true
    FROM $customer_texts
)
SELECT
    table_name, column_name,
    count(*) AS records,
    count(*) - count(text) AS missing,
    count(*) FILTER (regexp_matches(text, $white_space)) AS padded,
    count(DISTINCT text) AS distinct_values,
    count(text) FILTER (valid IS NOT TRUE) AS invalid
FROM cells
GROUP BY table_name, column_name
