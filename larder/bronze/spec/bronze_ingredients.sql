SELECT field[1] AS ingredient_id,
       field[2] AS ingredient_name,
       field[3] AS category,
       field[4] AS unit_of_measure,
       try_cast(field[5] AS DOUBLE) AS cost_per_unit,
       field[6] AS supplier_id,
       try_cast(try_cast(field[7] AS DECIMAL(38, 0)) AS BIGINT) AS shelf_life_days,
       try_cast(try_cast(field[8] AS DECIMAL(38, 0)) AS BIGINT) AS minimum_stock_level,
       try_cast(try_cast(field[9] AS DECIMAL(38, 0)) AS BIGINT) AS maximum_stock_level,
       try_cast(field[10] AS BOOLEAN) AS is_perishable,
       field[11] AS storage_requirements,
       try_cast(field[12] AS TIMESTAMP) AS created_at,
       try_cast(field[13] AS BOOLEAN) AS is_active,
       try_cast(try_cast(field[14] AS DECIMAL(38, 0)) AS BIGINT) AS expiry_countdown_days
FROM record_verdicts
WHERE source = 'ingredients' AND reason IS NULL
