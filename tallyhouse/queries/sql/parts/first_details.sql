SELECT * FROM $parsed_details
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1
