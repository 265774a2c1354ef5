SELECT
    transaction_id, customer_id, transaction_date, qtty,
    units_before::DOUBLE AS units_before, (units - units_before)::DOUBLE AS shortfall
FROM $shared_ledger
WHERE transaction_type <> 'buy' AND units > units_before
