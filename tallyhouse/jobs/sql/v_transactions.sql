-- One row per transaction: its earliest-dated copy, and among those the one in the oldest snapshot.
SELECT
    transaction_id, customer_id, transaction_date, transaction_amount, transaction_status,
    transaction_type, qtty, price, customer_name, customer_email,
    qtty * price AS total_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_date, substring_index(coalesce(compacted_run, _metadata.file_path), 'transactions_', -1)
    ) AS _copy_no
    FROM parquet.`{folder}` WITH (recursiveFileLookup = true, pathGlobFilter = '{{*.parquet,_common_metadata}}')
)
WHERE _copy_no = 1
