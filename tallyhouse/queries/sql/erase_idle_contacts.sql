SELECT * EXCLUDE (active) REPLACE (
    CASE WHEN active THEN customer_name END AS customer_name, CASE WHEN active THEN customer_email END AS customer_email
)
FROM (
    SELECT
        *,
        max(transaction_date) OVER (PARTITION BY customer_id) >= max(run_at::DATE) OVER () - INTERVAL 12 MONTH AS active
    FROM snapshot_rows
)
