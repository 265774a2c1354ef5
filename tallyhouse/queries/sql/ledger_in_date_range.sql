SELECT * FROM $inventory_cost_ledger WHERE transaction_date BETWEEN DATE '2024-02-29' AND DATE '2024-08-15'
