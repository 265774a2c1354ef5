SELECT
    customer_id,
    first(customer_name ORDER BY line_no) AS customer_name,
    first(customer_email ORDER BY line_no) AS customer_email,
    count(*) AS records,
    count(DISTINCT [customer_name, customer_email]) > 1 AS conflicting
FROM $parsed_customers
WHERE customer_id IS NOT NULL
GROUP BY customer_id
