SELECT
    coalesce(month, 'all') AS mes,
    coalesce(status, 'all') AS transaction_status,
    coalesce(type, 'all') AS transaction_type,
    count(*) AS total, count(DISTINCT customer_id) AS customers,
    sum(transaction_amount) AS amount, sum(qtty * price) AS total_value
FROM (
    SELECT *, strftime(transaction_date, '%Y-%m') AS month, transaction_status AS status, transaction_type AS type
    FROM $curated_transactions
)
GROUP BY CUBE (month, status, type)
HAVING count(*) > 0
