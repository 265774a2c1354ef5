SELECT
    line_no,
    CASE WHEN transaction_id NOT IN $missing_markers THEN transaction_id END AS transaction_id,
    CASE WHEN transaction_type NOT IN $missing_markers THEN transaction_type END AS transaction_type,
    CASE WHEN qtty NOT IN $missing_markers THEN qtty END AS qtty,
    CASE WHEN price NOT IN $missing_markers THEN price END AS price
FROM raw_details
