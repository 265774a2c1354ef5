SELECT
    arg_min(transaction_id, step) AS first_transaction_id,
    min(transaction_date) AS start_date,
    max(transaction_date) FILTER (units_held = 0) AS end_date,
    count(*) AS movements,
    max(units_held)::DOUBLE AS peak_units,
    sum(qtty) FILTER (transaction_type = 'buy') AS units_bought
FROM (
    SELECT *, count(*) FILTER (units_before = 0) OVER (ORDER BY step) AS period
    FROM $shared_ledger
    WHERE transaction_type = 'buy' OR units_before > 0
)
GROUP BY period
