WITH entries AS (SELECT *, customer_id AS account FROM $approved_trades)
SELECT * FROM $booked
