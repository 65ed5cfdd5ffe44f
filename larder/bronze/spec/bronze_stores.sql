SELECT field[1] AS store_id,
       field[2] AS store_name,
       field[3] AS address,
       field[4] AS suburb,
       field[5] AS city,
       field[6] AS state,
       try_cast(try_cast(field[7] AS DECIMAL(38, 0)) AS BIGINT) AS postcode,
       field[8] AS phone,
       field[9] AS manager_name,
       try_cast(field[10] AS DATE) AS opening_date,
       field[11] AS store_config,
       try_cast(field[12] AS TIMESTAMP) AS created_at,
       try_cast(field[13] AS BOOLEAN) AS is_active,
       try_cast(field[14] AS DOUBLE) AS fixed_profit_rate
FROM record_verdicts
WHERE source = 'stores' AND reason IS NULL
