WITH starts AS (
    SELECT *, (
        customer_id, transaction_date, transaction_amount, transaction_status, transaction_type, qtty, price
    ) AS content
    FROM snapshot_rows
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY transaction_id ORDER BY run_at)
)
SELECT
    transaction_id, row_number() OVER runs AS version_no,
    customer_id, transaction_date, transaction_amount, transaction_status, transaction_type, qtty, price,
    run_at AS valid_from, lead(run_at) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY transaction_id ORDER BY run_at)
