WITH steps AS (
    SELECT
        transaction_id, run_at, transaction_status AS to_status,
        lag(transaction_status) OVER (PARTITION BY transaction_id ORDER BY run_at) AS from_status
    FROM snapshot_rows
),
waits AS (
    SELECT *, run_at::DATE - max(run_at::DATE) FILTER (from_status IS DISTINCT FROM to_status) OVER (
        PARTITION BY transaction_id ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS wait
    FROM steps
)
SELECT
    strftime(run_at, '%Y-%m') AS mes, from_status, to_status,
    count(*) AS transitions, avg(wait) AS mean_wait_days, max(wait) AS max_wait_days
FROM waits
WHERE from_status <> to_status
GROUP BY ALL
