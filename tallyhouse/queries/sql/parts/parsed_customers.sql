SELECT * REPLACE (
    regexp_replace(regexp_replace(customer_id, $white_space, '', 'g'), '^C0*(\d+)\z', 'C\1') AS customer_id
)
FROM $customer_texts
