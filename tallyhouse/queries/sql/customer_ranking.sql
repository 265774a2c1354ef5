SELECT row_number() OVER (ORDER BY round(volume_total, 2) DESC, customer_id, customer_name NULLS FIRST) AS rank, *
FROM $customer_volume_3m
