WITH pending AS (
    SELECT *, (SELECT max(run_at)::DATE FROM snapshot_rows) - transaction_date AS age
    FROM $upsert_latest_transactions
    WHERE transaction_status = 'pending'
)
SELECT
    CASE
        WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 90 THEN '31-90'
        WHEN age <= 365 THEN '91-365' ELSE '366+'
    END AS age_band,
    count(*) AS transactions, count(DISTINCT customer_id) AS customers,
    sum(transaction_amount) AS amount, min(transaction_date) AS oldest_date
FROM pending
GROUP BY age_band
