SELECT field[1] AS ledger_id,
       field[2] AS store_id,
       field[3] AS ingredient_id,
       field[4] AS batch_id,
       field[5] AS transaction_type,
       try_cast(field[6] AS DOUBLE) AS quantity_change,
       try_cast(field[7] AS DOUBLE) AS quantity_after,
       try_cast(field[8] AS DOUBLE) AS unit_cost,
       field[9] AS reference_id,
       try_cast(field[10] AS DATE) AS transaction_date,
       try_cast(field[11] AS DATE) AS created_at
FROM record_verdicts
WHERE source = 'inventory_ledger' AND reason IS NULL
