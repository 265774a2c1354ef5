WITH arrivals AS (
    SELECT strftime(transaction_date, '%Y-%m') AS mes, run_at::DATE - transaction_date AS delay
    FROM snapshot_rows
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_at) = 1
)
SELECT
    mes, count(*) AS transactions, count(*) FILTER (delay > 7) AS late,
    list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_days,
    list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_days,
    max(delay) AS max_days
FROM arrivals
GROUP BY mes
