WITH booked AS MATERIALIZED (SELECT *, abs(units_held - units_before) AS moved FROM $own_ledgers),
totals AS MATERIALIZED (
    SELECT *, sum(moved) OVER (PARTITION BY customer_id, transaction_type ORDER BY step) AS total FROM booked
),
lots AS (SELECT * FROM totals WHERE transaction_type = 'buy'),
taken AS MATERIALIZED (
    SELECT
        lots.transaction_id, sales.transaction_id AS sale_id, sales.transaction_date AS sale_date,
        sales.price AS sale_price,
        least(lots.total, sales.total) - greatest(lots.total - lots.moved, sales.total - sales.moved) AS part
    FROM lots
    JOIN totals sales USING (customer_id)
    WHERE sales.transaction_type = 'sell' AND part > 0
),
parts AS (
    SELECT * FROM taken
    UNION ALL
    SELECT transaction_id, NULL, NULL, NULL, any_value(moved) - coalesce(sum(part), 0)
    FROM lots LEFT JOIN taken USING (transaction_id)
    GROUP BY transaction_id
)
SELECT
    customer_id, transaction_id AS buy_id, transaction_date AS buy_date, price AS buy_price,
    sale_id, sale_date, sale_price, part::DOUBLE AS units
FROM lots JOIN parts USING (transaction_id)
WHERE part > 0
