SELECT field[1] AS transaction_id,
       field[2] AS product_id,
       try_cast(try_cast(field[3] AS DECIMAL(38, 0)) AS BIGINT) AS quantity,
       try_cast(field[4] AS DOUBLE) AS unit_price,
       try_cast(field[5] AS DOUBLE) AS line_total,
       field[6] AS customization,
       field[7] AS preparation_notes,
       try_cast(field[8] AS TIMESTAMP) AS created_at
FROM record_verdicts
WHERE source = 'transaction_lines' AND reason IS NULL
