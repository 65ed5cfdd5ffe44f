SELECT field[1] AS recipe_id,
       field[2] AS product_id,
       field[3] AS recipe_name,
       try_cast(try_cast(field[4] AS DECIMAL(38, 0)) AS BIGINT) AS version,
       field[5] AS instructions,
       try_cast(try_cast(field[6] AS DECIMAL(38, 0)) AS BIGINT) AS prep_time_minutes,
       try_cast(try_cast(field[7] AS DECIMAL(38, 0)) AS BIGINT) AS serving_size,
       try_cast(field[8] AS TIMESTAMP) AS created_at,
       try_cast(field[9] AS BOOLEAN) AS is_active
FROM record_verdicts
WHERE source = 'recipes' AND reason IS NULL
