SELECT
    run_at, strftime(run_at, 'transactions_%Y%m%d_%H%M%S') AS snapshot_name, count(*) AS row_count,
    count(*) FILTER (arrival = 1) AS new_transactions, count(*) FILTER (precedence = 1) AS curated_rows,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY transaction_id ORDER BY run_at) AS arrival,
        row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, run_at) AS precedence
    FROM snapshot_rows
)
GROUP BY run_at
