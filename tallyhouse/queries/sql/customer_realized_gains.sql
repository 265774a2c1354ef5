SELECT
    customer_id, strftime(transaction_date, '%Y-%m') AS mes, count(*) AS sale_count,
    sum(covered) AS covered_units, sum(covered * price) AS proceeds, sum(covered * cost_before) AS cost_basis,
    round(proceeds - cost_basis, 6) AS gain
FROM (SELECT *, least(units, units_before)::DOUBLE AS covered FROM $own_ledgers WHERE transaction_type <> 'buy')
GROUP BY customer_id, mes
