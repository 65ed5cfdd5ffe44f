WITH raw_rows(table_name, id, active, dated) AS (
    SELECT 'raw_stores', #1, is_active IS TRUE, true FROM raw_stores
    UNION ALL SELECT 'raw_suppliers', #1, is_active IS TRUE, true FROM raw_suppliers
    UNION ALL SELECT 'raw_ingredients', #1, is_active IS TRUE, true FROM raw_ingredients
    UNION ALL SELECT 'raw_products', #1, true, true FROM raw_products
    UNION ALL SELECT 'raw_inventory_batches', #1, true, true FROM raw_inventory_batches
    UNION ALL SELECT 'raw_inventory_ledger', #1, true, transaction_date IS NOT NULL
              FROM raw_inventory_ledger
), fates AS (
    SELECT table_name,
           CASE WHEN id IS NULL THEN 'null_id'
                WHEN NOT active THEN 'inactive' WHEN NOT dated THEN 'undated'
                WHEN table_name = 'raw_inventory_ledger' THEN 'kept'
                WHEN row_number() OVER (PARTITION BY table_name, id, active) > 1 THEN 'superseded'
                ELSE 'kept' END AS fate
    FROM raw_rows
    UNION ALL
    SELECT unnest(['raw_stores', 'raw_suppliers', 'raw_ingredients', 'raw_products',
                   'raw_inventory_batches', 'raw_inventory_ledger']), NULL
)
SELECT table_name, count(fate) AS rows_in,
       count(*) FILTER (fate = 'null_id') AS null_id,
       count(*) FILTER (fate = 'inactive') AS inactive,
       count(*) FILTER (fate = 'undated') AS undated,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'kept') AS kept
FROM fates
GROUP BY ALL
