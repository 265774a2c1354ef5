WITH shown AS (FROM $curated_transactions WHERE year(transaction_date) = 2024),
months AS MATERIALIZED (FROM $monthly_cost_and_position WHERE mes LIKE '2024-%')
SELECT 'total_transactions' AS component, 'all' AS label, count(*)::DOUBLE AS figure FROM shown
UNION ALL SELECT 'total_approved', 'all', count(*) FROM shown WHERE transaction_status = 'approved'
UNION ALL
    SELECT 'monthly_status', strftime(transaction_date, '%Y-%m/') || transaction_status, count(*)
    FROM shown GROUP BY ALL
UNION ALL (
    SELECT 'top_transactions', transaction_id, transaction_amount
    FROM shown ORDER BY transaction_amount DESC, transaction_id LIMIT 5
)
UNION ALL
    SELECT 'status_share', transaction_status, 100 * count(*) / (SELECT count(*) FROM shown)
    FROM shown GROUP BY transaction_status
UNION ALL SELECT 'monthly_cost', mes, preco_medio FROM months
UNION ALL SELECT 'monthly_position', mes, estoque_acumulado FROM months
UNION ALL SELECT 'mean_rejections', 'all', media_rejeicoes_por_mes FROM $mean_monthly_rejections
UNION ALL SELECT 'top_customer', customer_id, volume_total FROM $top_customer_3m
UNION ALL SELECT 'customer_ranking', rank::VARCHAR, volume_total FROM $customer_ranking
