WITH snapshot_rows AS MATERIALIZED (SELECT *, 0 AS run_at FROM $clean_transactions)
SELECT 'approved_by_month' AS question, mes AS item, total_aprovadas AS total, valor_total AS figure
FROM $approved_by_month
UNION ALL
SELECT 'top_customer_3m', customer_id, total_transacoes, volume_total FROM $top_customer_3m
UNION ALL
SELECT 'mean_monthly_rejections', 'all', NULL, media_rejeicoes_por_mes FROM $mean_monthly_rejections
UNION ALL (
    SELECT 'inventory_cost_ledger', transaction_id, count(*) OVER (), preco_medio
    FROM $inventory_cost_ledger
    ORDER BY transaction_date DESC, transaction_id DESC
    LIMIT 1
)
