WITH contacts AS (
    SELECT customer_id, run_at, first([customer_name, customer_email] ORDER BY transaction_id) AS contact
    FROM snapshot_rows
    GROUP BY customer_id, run_at
),
starts AS (
    FROM contacts QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY customer_id ORDER BY run_at)
)
SELECT
    customer_id, row_number() OVER runs AS version_no, contact[1] AS customer_name, contact[2] AS customer_email,
    run_at AS valid_from, lead(run_at) OVER runs AS valid_to
FROM starts
WINDOW runs AS (PARTITION BY customer_id ORDER BY run_at)
