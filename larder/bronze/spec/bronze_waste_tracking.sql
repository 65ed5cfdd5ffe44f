SELECT field[1] AS waste_id,
       field[2] AS store_id,
       field[3] AS ingredient_id,
       field[4] AS batch_id,
       try_cast(field[5] AS DATE) AS waste_date,
       try_cast(field[6] AS DOUBLE) AS quantity_wasted,
       try_cast(field[7] AS DOUBLE) AS unit_cost,
       try_cast(field[8] AS DOUBLE) AS total_cost,
       field[9] AS waste_reason,
       field[10] AS reported_by
FROM record_verdicts
WHERE source = 'waste_tracking' AND reason IS NULL
