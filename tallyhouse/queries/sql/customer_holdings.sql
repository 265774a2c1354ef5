SELECT
    customer_id, transaction_date AS last_date, units_held, average_cost, units_held * average_cost AS book_value,
    units_held * (SELECT arg_max(mean_price, transaction_date) FROM $daily_price_summary) AS market_value
FROM $customer_cost_ledger
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC, transaction_id DESC) = 1
    AND units_held > 0
