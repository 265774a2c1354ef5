WITH curated AS $curated_transactions
SELECT round(avg(rejections), 2) AS media_rejeicoes_por_mes
FROM (
    SELECT count(*) AS rejections
    FROM curated
    WHERE transaction_status = 'rejected'
        AND transaction_date >= (SELECT max(transaction_date) - INTERVAL 1 YEAR FROM curated)
    GROUP BY strftime(transaction_date, '%Y-%m')
)
