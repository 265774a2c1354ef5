SELECT * EXCLUDE (run_at), min(run_at) OVER (PARTITION BY transaction_id) AS first_run_at, run_at AS last_run_at
FROM snapshot_rows
QUALIFY run_at = max(run_at) OVER (PARTITION BY transaction_id)
