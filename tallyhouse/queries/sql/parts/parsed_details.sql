SELECT * REPLACE (
    CASE WHEN regexp_full_match(qtty, $number_shape)
        THEN try_cast(trim(qtty) AS DOUBLE) END AS qtty,
    CASE WHEN regexp_full_match(price, $number_shape)
        THEN try_cast(trim(price) AS DOUBLE) END AS price
)
FROM $detail_texts
