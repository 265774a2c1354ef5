WITH runs AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous_run_at
    FROM snapshot_rows
    GROUP BY run_at
    QUALIFY previous_run_at IS NOT NULL
),
copies AS (
    SELECT run_at AS held_at, transaction_id, (
        customer_id, transaction_date, transaction_amount, transaction_status, transaction_type, qtty, price,
        customer_name, customer_email
    ) AS content
    FROM snapshot_rows
)
SELECT
    run_at, previous_run_at,
    count(*) FILTER (old.held_at IS NULL) AS added,
    count(*) FILTER (new.held_at IS NULL) AS dropped,
    count(*) FILTER (old.held_at < new.held_at AND old.content IS DISTINCT FROM new.content) AS changed,
    count(*) FILTER (old.content IS NOT DISTINCT FROM new.content) AS unchanged
FROM (FROM runs JOIN copies ON held_at = run_at) new
FULL JOIN (FROM runs JOIN copies ON held_at = previous_run_at) old USING (run_at, previous_run_at, transaction_id)
GROUP BY ALL
