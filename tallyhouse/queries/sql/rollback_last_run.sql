SELECT * EXCLUDE (run_at), qtty * price AS total_value, run_at
FROM snapshot_rows
WHERE run_at < (SELECT max(run_at) FROM snapshot_rows)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, run_at) = 1
