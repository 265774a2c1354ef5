-- Mean rejections per month in the last year of data. Months without any don't count.
WITH days AS (
    SELECT
        transaction_date,
        count_if(transaction_status = 'rejected') AS rejections,
        add_months(max(transaction_date) OVER (), -12) AS first_day
    FROM {namespace}.v_transactions
    GROUP BY transaction_date
)
SELECT round(try_divide(sum(rejections), count(DISTINCT trunc(transaction_date, 'month'))), 2)
    AS media_rejeicoes_por_mes
FROM days
WHERE rejections > 0 AND transaction_date >= first_day
