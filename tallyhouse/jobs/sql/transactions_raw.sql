-- Every row of every snapshot, read in place.
SELECT
    transaction_id, customer_id, transaction_date, transaction_amount, transaction_status,
    transaction_type, qtty, price, customer_name, customer_email
FROM parquet.`{folder}` WITH (recursiveFileLookup = true, pathGlobFilter = '{{*.parquet,_common_metadata}}')
