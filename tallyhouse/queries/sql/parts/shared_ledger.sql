WITH entries AS (SELECT *, '' AS account FROM $movements)
SELECT * FROM $booked
