WITH contenders AS (
    SELECT *, false AS delivered FROM $curated_transactions
    UNION ALL
    SELECT *, qtty * price, true FROM $clean_transactions
)
SELECT * EXCLUDE (delivered), CASE
    WHEN NOT delivered THEN 'kept'
    WHEN count(*) OVER (PARTITION BY transaction_id) = 1 THEN 'inserted'
    ELSE 'updated'
END AS merge_action
FROM contenders
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, delivered) = 1
