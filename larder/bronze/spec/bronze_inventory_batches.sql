SELECT field[1] AS batch_id,
       field[2] AS store_id,
       field[3] AS ingredient_id,
       try_cast(try_cast(field[4] AS DECIMAL(38, 0)) AS BIGINT) AS quantity_received,
       try_cast(field[5] AS DOUBLE) AS quantity_remaining,
       try_cast(field[6] AS DOUBLE) AS cost_per_unit,
       try_cast(field[7] AS DATE) AS received_date,
       try_cast(field[8] AS DATE) AS expiry_date,
       field[9] AS supplier_batch_number,
       field[10] AS status,
       try_cast(field[11] AS DATE) AS created_at
FROM record_verdicts
WHERE source = 'inventory_batches' AND reason IS NULL
