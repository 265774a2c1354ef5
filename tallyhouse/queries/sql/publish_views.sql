SELECT
    'transactions_raw' AS relation_name, count(*) AS row_count,
    (SELECT list(column_name ORDER BY column_name) FROM (DESCRIBE snapshot_rows) WHERE column_name <> 'run_at')
        AS column_names
FROM snapshot_rows
UNION ALL
SELECT
    'v_transactions' AS relation_name, count(*) AS row_count,
    (SELECT list(column_name ORDER BY column_name) FROM (DESCRIBE FROM $curated_transactions)) AS column_names
FROM $curated_transactions
UNION ALL
SELECT
    'v_aprovadas_por_mes' AS relation_name, count(*) AS row_count,
    (SELECT list(column_name ORDER BY column_name) FROM (DESCRIBE FROM $approved_by_month)) AS column_names
FROM $approved_by_month
UNION ALL
SELECT
    'v_top_cliente_3m' AS relation_name, count(*) AS row_count,
    (SELECT list(column_name ORDER BY column_name) FROM (DESCRIBE FROM $customer_volume_3m)) AS column_names
FROM $customer_volume_3m
UNION ALL
SELECT
    'v_media_rejeicoes_mes' AS relation_name, count(*) AS row_count,
    (SELECT list(column_name ORDER BY column_name) FROM (DESCRIBE FROM $mean_monthly_rejections)) AS column_names
FROM $mean_monthly_rejections
UNION ALL
SELECT
    'v_preco_medio_estoque' AS relation_name, count(*) AS row_count,
    (SELECT list(column_name ORDER BY column_name) FROM (DESCRIBE FROM $inventory_cost_ledger)) AS column_names
FROM $inventory_cost_ledger
