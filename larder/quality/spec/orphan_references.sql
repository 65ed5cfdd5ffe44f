WITH links(table_name, column_name, ids) AS (
    SELECT 'raw_ingredients', 'supplier_id', list(supplier_id) FROM raw_ingredients
    UNION ALL SELECT 'raw_inventory_batches', 'store_id', list(store_id) FROM raw_inventory_batches
    UNION ALL SELECT 'raw_inventory_batches', 'ingredient_id', list(ingredient_id)
              FROM raw_inventory_batches
    UNION ALL SELECT 'raw_inventory_ledger', 'store_id', list(store_id) FROM raw_inventory_ledger
    UNION ALL SELECT 'raw_inventory_ledger', 'ingredient_id', list(ingredient_id)
              FROM raw_inventory_ledger
    UNION ALL SELECT 'raw_inventory_ledger', 'batch_id', list(batch_id) FROM raw_inventory_ledger
    UNION ALL SELECT 'raw_transactions', 'store_id', list(store_id) FROM raw_transactions
    UNION ALL SELECT 'raw_transaction_lines', 'transaction_id', list(transaction_id)
              FROM raw_transaction_lines
    UNION ALL SELECT 'raw_transaction_lines', 'product_id', list(product_id)
              FROM raw_transaction_lines
    UNION ALL SELECT 'raw_purchase_orders', 'store_id', list(store_id) FROM raw_purchase_orders
    UNION ALL SELECT 'raw_purchase_orders', 'supplier_id', list(supplier_id)
              FROM raw_purchase_orders
    UNION ALL SELECT 'raw_purchase_order_lines', 'purchase_order_id', list(purchase_order_id)
              FROM raw_purchase_order_lines
    UNION ALL SELECT 'raw_purchase_order_lines', 'ingredient_id', list(ingredient_id)
              FROM raw_purchase_order_lines
), parents(column_name, id, usable) AS (
    SELECT 'store_id', store_id, bool_or(is_active IS TRUE) FROM raw_stores GROUP BY 2
    UNION SELECT 'supplier_id', supplier_id, bool_or(is_active IS TRUE)
              FROM raw_suppliers GROUP BY 2
    UNION SELECT 'ingredient_id', ingredient_id, bool_or(is_active IS TRUE)
              FROM raw_ingredients GROUP BY 2
    UNION SELECT 'product_id', product_id, true FROM raw_products
    UNION SELECT 'batch_id', batch_id, true FROM raw_inventory_batches
    UNION SELECT 'transaction_id', transaction_id, true FROM raw_transactions
    UNION SELECT 'purchase_order_id', purchase_order_id, true FROM raw_purchase_orders
), mentions AS (
    SELECT *, CASE WHEN id IS NULL THEN 'null' WHEN usable IS NULL THEN 'unknown'
                   WHEN usable THEN 'sound' ELSE 'inactive' END AS finding
    FROM (SELECT table_name, column_name, unnest(ids) AS id FROM links)
    LEFT JOIN parents USING (column_name, id)
)
SELECT table_name, column_name, count(finding) AS row_count,
       count(*) FILTER (finding = 'null') AS null_rows,
       count(*) FILTER (finding = 'unknown') AS unknown_rows,
       count(DISTINCT id) FILTER (finding = 'unknown') AS unknown_ids,
       count(*) FILTER (finding = 'inactive') AS inactive_rows
FROM (SELECT table_name, column_name FROM links)
LEFT JOIN mentions USING (table_name, column_name)
GROUP BY ALL
