WITH earlier_runs AS (FROM snapshot_rows WHERE run_at < (SELECT max(run_at) FROM snapshot_rows)),
old AS (
    WITH snapshot_rows AS (FROM earlier_runs)
    SELECT transaction_id, transaction_date, transaction_type, qtty, price FROM $movements
),
new AS (SELECT transaction_id, transaction_date, transaction_type, qtty, price FROM $movements)
SELECT * FROM $inventory_cost_ledger
WHERE transaction_date >= (
    SELECT min(transaction_date) FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old))
)
