SELECT
    transaction_id, customer_id, transaction_date, transaction_type, qtty, price,
    units_held::DOUBLE AS units_held, average_cost
FROM $own_ledgers
