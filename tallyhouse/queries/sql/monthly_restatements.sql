WITH spans AS MATERIALIZED (
    SELECT *, lead(run_at) OVER (PARTITION BY transaction_id ORDER BY run_at) AS left_at
    FROM $compact_snapshots
    QUALIFY transaction_status = 'approved'
),
events AS (SELECT run_at, mes FROM spans UNION SELECT left_at, mes FROM spans WHERE left_at IS NOT NULL)
SELECT
    e.run_at, mes,
    count(*) FILTER (s.run_at = e.run_at) AS added,
    count(*) FILTER (left_at = e.run_at) AS removed,
    count(*) FILTER (left_at IS NULL OR left_at > e.run_at) AS total_aprovadas,
    sum(if(left_at <= e.run_at, 0, transaction_amount)) AS valor_total
FROM events e JOIN spans s USING (mes)
WHERE s.run_at <= e.run_at
GROUP BY e.run_at, mes
