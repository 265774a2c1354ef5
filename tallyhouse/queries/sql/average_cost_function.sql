WITH RECURSIVE elements AS MATERIALIZED (
    SELECT
        list_id, generate_subscripts(types, 1) - 1 AS element_no,
        unnest(types) AS transaction_type, unnest(qtds) AS qtty, unnest(prices) AS price
    FROM movement_lists
    WHERE len(types) = len(qtds) AND len(types) = len(prices)
        AND len([x FOR x IN qtds || prices IF NOT isfinite(x)]) = 0
),
states (list_id, element_no, units, cost) AS (
    SELECT DISTINCT list_id, -1::BIGINT, 0::DOUBLE, 0::DOUBLE FROM elements
    UNION ALL
    SELECT
        e.list_id, e.element_no,
        if(transaction_type = 'buy', units + coalesce(qtty, 0), greatest(units - coalesce(qtty, 0), 0)) AS units_after,
        CASE
            WHEN units_after <= 0 THEN 0
            WHEN transaction_type = 'buy' THEN (units * cost + coalesce(qtty, 0) * coalesce(price, 0)) / units_after
            ELSE cost
        END
    FROM states s JOIN elements e ON e.list_id = s.list_id AND e.element_no = s.element_no + 1
)
SELECT elements.*, floor(units * 100 + 0.5) / 100 AS estoque, floor(cost * 100 + 0.5) / 100 AS pm
FROM elements JOIN states USING (list_id, element_no)
