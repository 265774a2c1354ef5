SELECT *, qtty * price AS total_value, 2::BIGINT AS copies FROM $clean_transactions
