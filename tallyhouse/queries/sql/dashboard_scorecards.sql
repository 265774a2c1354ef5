SELECT
    count(*) AS total_transactions,
    count(*) FILTER (transaction_status = 'approved') AS total_approved,
    $mean_monthly_rejections AS media_rejeicoes_por_mes,
    (SELECT customer_name FROM $top_customer_3m) AS top_customer_name,
    (SELECT volume_total FROM $top_customer_3m) AS top_customer_volume
FROM $curated_transactions
