SELECT
    strftime(transaction_date, '%Y-%m') AS mes,
    arg_min(units_before * cost_before, step) AS opening_value,
    sum(if(transaction_type = 'buy', qtty * price, 0)) AS purchases,
    sum(sold * cost_before) AS cost_of_sales,
    arg_max(units_held * average_cost, step) AS closing_value,
    sum(sold * price) AS proceeds,
    proceeds - cost_of_sales AS gain,
    sum(if(transaction_type = 'buy', 0, units - sold))::DOUBLE AS oversold_units
FROM (SELECT *, greatest(units_before - units_held, 0) AS sold FROM $shared_ledger)
GROUP BY mes
