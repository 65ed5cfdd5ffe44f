SELECT 'bronze' AS layer, 'dates' AS object_name, count(*) AS row_count, NULL::DOUBLE AS amount
FROM raw_dates
UNION ALL SELECT 'bronze', 'ingredients', count(*), NULL FROM raw_ingredients
UNION ALL SELECT 'bronze', 'inventory_ledger', count(*), NULL FROM raw_inventory_ledger
UNION ALL SELECT 'bronze', 'inventory_batches', count(*), NULL FROM raw_inventory_batches
UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM raw_products
UNION ALL SELECT 'bronze', 'purchase_order_lines', count(*), NULL FROM raw_purchase_order_lines
UNION ALL SELECT 'bronze', 'purchase_orders', count(*), NULL FROM raw_purchase_orders
UNION ALL SELECT 'bronze', 'stores', count(*), NULL FROM raw_stores
UNION ALL SELECT 'bronze', 'suppliers', count(*), NULL FROM raw_suppliers
UNION ALL SELECT 'bronze', 'transaction_lines', count(*), NULL FROM raw_transaction_lines
UNION ALL SELECT 'bronze', 'transactions', count(*), NULL FROM raw_transactions
UNION ALL SELECT 'bronze', 'recipes', count(*), NULL FROM bronze_recipes
UNION ALL SELECT 'bronze', 'recipe_ingredients', count(*), NULL FROM bronze_recipe_ingredients
UNION ALL SELECT 'bronze', 'waste_tracking', count(*), NULL FROM bronze_waste_tracking
UNION ALL SELECT 'silver', table_name, row_count, NULL FROM silver_layer_rebuild
UNION ALL SELECT 'gold', * FROM gold_layer_publish
