SELECT * FROM $curated_transactions WHERE transaction_status = 'approved'
