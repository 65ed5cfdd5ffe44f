SELECT 'dim_suppliers' AS table_name, count(*) AS row_count, count(DISTINCT #1) AS distinct_ids
FROM dim_suppliers
UNION ALL SELECT 'dim_stores', count(*), count(DISTINCT #1) FROM dim_stores
UNION ALL SELECT 'dim_products', count(*), count(DISTINCT #1) FROM dim_products
UNION ALL SELECT 'dim_ingredients', count(*), count(DISTINCT #1) FROM dim_ingredients
UNION ALL SELECT 'dim_batches', count(*), count(DISTINCT #1) FROM dim_batches
UNION ALL SELECT 'dim_recipes', count(*), count(DISTINCT #1) FROM dim_recipes
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT #1) FROM dim_date
UNION ALL SELECT 'fact_inventory_transactions', count(*), count(DISTINCT #1)
          FROM fact_inventory_transactions
UNION ALL SELECT 'fact_sales_transactions', count(*), count(DISTINCT #1)
          FROM fact_sales_transactions
UNION ALL SELECT 'fact_purchase_orders', count(*), count(DISTINCT #1) FROM fact_purchase_orders
UNION ALL SELECT 'fact_waste_tracking', count(*), count(DISTINCT #1) FROM fact_waste_tracking
UNION ALL SELECT 'bridge_recipes_ingredients', count(*), count(DISTINCT #1)
          FROM bridge_recipes_ingredients
