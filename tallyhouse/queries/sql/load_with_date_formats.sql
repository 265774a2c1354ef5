WITH raw_headers AS (
    SELECT * REPLACE (
        regexp_replace(
            regexp_replace(transaction_date, '^(\d{4}-\d\d?-\d\d?) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z', '\1'),
            '^(\d\d?)/(\d\d?)/(\d{4})\z', '\3-\2-\1'
        ) AS transaction_date
    )
    FROM main.raw_headers
)
SELECT * FROM $clean_transactions
