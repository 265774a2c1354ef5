WITH RECURSIVE accounts AS MATERIALIZED (
    SELECT DISTINCT customer_id, CASE WHEN contains(customer_email, '@') THEN translate(
        regexp_replace(customer_email, $white_space, '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) END AS address
    FROM $parsed_customers
    WHERE customer_id IS NOT NULL
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT reached.customer_id, b.customer_id
    FROM reached
    JOIN accounts a ON a.customer_id = other_id
    JOIN accounts b ON a.address = b.address
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
