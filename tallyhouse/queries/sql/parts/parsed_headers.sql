SELECT * REPLACE (
    regexp_replace(regexp_replace(customer_id, $white_space, '', 'g'), '^C0*(\d+)\z', 'C\1') AS customer_id,
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d?-\d\d?') AND transaction_date >= '0001'
        THEN try_cast(transaction_date AS DATE) END AS transaction_date,
    CASE WHEN regexp_full_match(transaction_amount, $number_shape)
        THEN try_cast(trim(transaction_amount) AS DOUBLE) END AS transaction_amount
)
FROM $header_texts
