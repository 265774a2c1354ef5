SELECT
    t.transaction_id,
    count(*) AS copies,
    count(DISTINCT [t.customer_id, t.transaction_date, t.transaction_amount, t.transaction_status]) AS versions,
    min(line_no) AS kept_line_no,
    min(line_no) FILTER (
        p.customer_id IS NOT NULL AND p.transaction_date IS NOT NULL AND p.transaction_amount > 0
        AND p.transaction_status IN ('approved', 'rejected', 'pending')
    ) AS first_valid_line_no,
    coalesce(first_valid_line_no <> kept_line_no, false) AS valid_copy_lost
FROM $header_texts t JOIN $parsed_headers p USING (line_no)
WHERE t.transaction_id IS NOT NULL
GROUP BY t.transaction_id
HAVING versions > 1
