SELECT
    transaction_date, count(*) AS trades, sum(qtty) AS units, sum(qtty * price) / sum(qtty) AS mean_price,
    first(price ORDER BY transaction_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY transaction_id) AS close_price
FROM $approved_trades
GROUP BY transaction_date
