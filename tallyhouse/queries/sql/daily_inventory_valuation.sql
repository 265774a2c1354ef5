WITH closes AS MATERIALIZED (
    SELECT
        transaction_date, count(*) AS movements,
        sum(if(transaction_type = 'buy', qtty, 0)) AS units_bought,
        sum(if(transaction_type = 'buy', 0, qtty)) AS units_sold,
        arg_max(units_held, step)::DOUBLE AS units_held, arg_max(average_cost, step) AS average_cost
    FROM $shared_ledger
    GROUP BY transaction_date
),
calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE AS valuation_date
    FROM closes
)
SELECT
    valuation_date,
    if(valuation_date = transaction_date, movements, 0) AS movements,
    if(valuation_date = transaction_date, units_bought, 0) AS units_bought,
    if(valuation_date = transaction_date, units_sold, 0) AS units_sold,
    units_held, average_cost, units_held * average_cost AS book_value
FROM calendar ASOF JOIN closes ON valuation_date >= transaction_date
