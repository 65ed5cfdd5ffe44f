SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM (
    SELECT 'raw_dates', #1::VARCHAR, to_json(t) FROM raw_dates t
    UNION ALL SELECT 'raw_stores', #1, to_json(t) FROM raw_stores t
    UNION ALL SELECT 'raw_suppliers', #1, to_json(t) FROM raw_suppliers t
    UNION ALL SELECT 'raw_ingredients', #1, to_json(t) FROM raw_ingredients t
    UNION ALL SELECT 'raw_products', #1, to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_inventory_batches', #1, to_json(t) FROM raw_inventory_batches t
    UNION ALL SELECT 'raw_inventory_ledger', #1, to_json(t) FROM raw_inventory_ledger t
    UNION ALL SELECT 'raw_transactions', #1, to_json(t) FROM raw_transactions t
    UNION ALL SELECT 'raw_purchase_orders', #1, to_json(t) FROM raw_purchase_orders t
    UNION ALL SELECT 'raw_purchase_order_lines', #1, to_json(t) FROM raw_purchase_order_lines t
) AS keyed(table_name, key_value, content)
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
