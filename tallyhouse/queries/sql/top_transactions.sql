SELECT
    row_number() OVER (ORDER BY transaction_amount DESC, transaction_id) AS rank, transaction_id, transaction_amount
FROM $curated_transactions
QUALIFY rank <= 5
