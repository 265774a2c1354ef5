-- The rows of `entries` with the state before and after each, one step at a time within every account.
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT
        *, qtty::VARCHAR::DECIMAL(37, 9) AS units,
        row_number() OVER (PARTITION BY account ORDER BY transaction_date, transaction_id) AS step
    FROM entries
),
states (account, step, units_before, cost_before, units_held, average_cost) AS (
    SELECT DISTINCT account, 0::BIGINT, 0::DECIMAL(37, 9), 0::DOUBLE, 0::DECIMAL(37, 9), 0::DOUBLE FROM steps
    UNION ALL
    SELECT
        steps.account, steps.step, units_held, average_cost,
        greatest(units_held + if(transaction_type = 'buy', units, -units), 0) AS units_after,
        CASE
            WHEN units_after = 0 THEN 0
            WHEN transaction_type = 'buy' THEN (units_held * average_cost + units * price) / units_after
            ELSE average_cost
        END
    FROM states JOIN steps ON steps.account = states.account AND steps.step = states.step + 1
)
SELECT * FROM steps JOIN states USING (account, step)
