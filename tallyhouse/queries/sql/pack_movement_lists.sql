SELECT
    customer_id, strftime(transaction_date, '%Y-%m') AS mes,
    list(transaction_id ORDER BY transaction_date, transaction_id) AS ids,
    list(transaction_date ORDER BY transaction_date, transaction_id) AS dates,
    list(transaction_type ORDER BY transaction_date, transaction_id) AS types,
    list(qtty ORDER BY transaction_date, transaction_id) AS qtds,
    list(price ORDER BY transaction_date, transaction_id) AS prices
FROM $movements
GROUP BY customer_id, mes
