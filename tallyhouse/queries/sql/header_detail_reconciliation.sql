SELECT
    transaction_id,
    coalesce(h.n, 0) AS header_count,
    coalesce(d.n, 0) AS detail_count,
    CASE WHEN d.n IS NULL THEN 'no_detail' WHEN h.n IS NULL THEN 'no_header' ELSE 'repeated' END AS finding
FROM (SELECT transaction_id, count(*) AS n FROM $header_texts GROUP BY ALL) h
FULL JOIN (SELECT transaction_id, count(*) AS n FROM $detail_texts GROUP BY ALL) d USING (transaction_id)
WHERE transaction_id IS NOT NULL AND (header_count <> 1 OR detail_count <> 1)
