WITH before AS (
    SELECT layer, object_name,
           IF(object_name SIMILAR TO '.*(recipe|waste_tracking).*', 0, row_count) AS rows_before
    FROM ({warehouse_objects})
), last_export AS (
    SELECT * FROM landing_records
    WHERE file_name = 'dim_date_with_weather.csv'
    QUALIFY folder = max(folder) OVER ()
), new_dates AS (
    WITH landing_records AS (FROM last_export) FROM ({bronze_dates})
), after AS (
    WITH raw_dates AS (
        FROM new_dates UNION ALL FROM main.raw_dates WHERE NOT EXISTS (FROM last_export)
    ),
    raw_ingredients AS (
        FROM main.raw_ingredients UNION ALL FROM bronze_ingredients
    ),
    raw_inventory_ledger AS (
        FROM main.raw_inventory_ledger UNION ALL FROM bronze_inventory_ledger
    ),
    raw_inventory_batches AS (
        FROM main.raw_inventory_batches UNION ALL FROM bronze_inventory_batches
    ),
    raw_products AS (
        FROM main.raw_products UNION ALL FROM bronze_products
    ),
    raw_purchase_order_lines AS (
        FROM main.raw_purchase_order_lines UNION ALL FROM bronze_purchase_order_lines
    ),
    raw_purchase_orders AS (
        FROM main.raw_purchase_orders UNION ALL FROM bronze_purchase_orders
    ),
    raw_stores AS (
        FROM main.raw_stores UNION ALL FROM bronze_stores
    ),
    raw_suppliers AS (
        FROM main.raw_suppliers UNION ALL FROM bronze_suppliers
    ),
    raw_transaction_lines AS (
        FROM main.raw_transaction_lines UNION ALL FROM bronze_transaction_lines
    ),
    raw_transactions AS (
        FROM main.raw_transactions UNION ALL FROM bronze_transactions
    )
    FROM ({warehouse_objects})
    LEFT JOIN ({first_report_dates}) USING (object_name)
)
SELECT layer, object_name, rows_before, row_count, amount, first_date
FROM before
JOIN after USING (layer, object_name)
