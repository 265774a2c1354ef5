SELECT
    transaction_id, transaction_date, price,
    median(price) OVER (PARTITION BY transaction_date) AS day_median, price / day_median AS ratio
FROM $curated_transactions
QUALIFY price > 2 * day_median OR price < day_median / 2
