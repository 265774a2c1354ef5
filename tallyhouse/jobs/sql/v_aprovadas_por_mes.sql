-- Count and amount of the approved transactions of every month that has any.
SELECT
    substring_index(string(transaction_date), '-', 2) AS mes,
    count(*) AS total_aprovadas,
    sum(transaction_amount) AS valor_total
FROM {namespace}.v_transactions
WHERE transaction_status = 'approved'
GROUP BY ALL
