SELECT *, strftime(transaction_date, '%Y-%m') AS mes
FROM snapshot_rows s
WHERE NOT EXISTS (
    SELECT 1 FROM snapshot_rows older
    WHERE older.transaction_id = s.transaction_id
        AND older.run_at < s.run_at AND older.transaction_date <= s.transaction_date
)
