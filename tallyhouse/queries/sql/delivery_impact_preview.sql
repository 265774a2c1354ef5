WITH merged AS MATERIALIZED (SELECT *, strftime(transaction_date, '%Y-%m') AS mes FROM $merge_delivery_into_curated),
changed_months AS (
    SELECT mes FROM merged WHERE merge_action <> 'kept' AND transaction_status = 'approved'
    UNION
    SELECT strftime(transaction_date, '%Y-%m') FROM $approved_trades
    WHERE transaction_id IN (SELECT transaction_id FROM merged WHERE merge_action = 'updated')
),
after_loading AS (
    SELECT mes, count(*) AS transactions, sum(transaction_amount) AS amount
    FROM merged WHERE transaction_status = 'approved' GROUP BY mes
)
SELECT
    mes, coalesce(total_aprovadas, 0) AS count_before, coalesce(valor_total, 0) AS amount_before,
    coalesce(transactions, 0) AS count_after, coalesce(amount, 0) AS amount_after
FROM changed_months LEFT JOIN $approved_by_month USING (mes) LEFT JOIN after_loading USING (mes)
