-- The delivered rows stand in for the extract's bronze tables.
WITH raw_ingredients AS (FROM bronze_ingredients),
raw_inventory_ledger AS (FROM bronze_inventory_ledger),
raw_inventory_batches AS (FROM bronze_inventory_batches),
raw_products AS (FROM bronze_products),
raw_purchase_order_lines AS (FROM bronze_purchase_order_lines),
raw_purchase_orders AS (FROM bronze_purchase_orders),
raw_stores AS (FROM bronze_stores),
raw_suppliers AS (FROM bronze_suppliers),
raw_transaction_lines AS (FROM bronze_transaction_lines),
raw_transactions AS (FROM bronze_transactions),
raw_dates AS (FROM bronze_dates)
SELECT 'bronze' AS layer, source AS object_name, row_count, NULL::DOUBLE AS amount
FROM bronze_load_restart
UNION ALL SELECT 'silver', table_name, row_count, NULL FROM ({silver_layer_rebuild})
UNION ALL SELECT 'gold', * FROM ({gold_layer_publish})
