SELECT
    line_no,
    CASE WHEN customer_id NOT IN $missing_markers THEN customer_id END AS customer_id,
    CASE WHEN customer_name NOT IN $missing_markers THEN customer_name END AS customer_name,
    CASE WHEN customer_email NOT IN $missing_markers THEN customer_email END AS customer_email
FROM raw_customers
