SELECT field[1] AS product_id,
       field[2] AS product_name,
       field[3] AS category,
       try_cast(field[4] AS DOUBLE) AS cost_price,
       try_cast(field[5] AS DOUBLE) AS selling_price,
       try_cast(try_cast(field[6] AS DECIMAL(38, 0)) AS BIGINT) AS prep_time_minutes,
       try_cast(field[7] AS BOOLEAN) AS is_available,
       field[8] AS product_details,
       try_cast(field[9] AS TIMESTAMP) AS created_at,
       try_cast(field[10] AS TIMESTAMP) AS updated_at
FROM record_verdicts
WHERE source = 'products' AND reason IS NULL
