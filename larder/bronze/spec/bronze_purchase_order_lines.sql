SELECT field[1] AS purchase_order_line_id,
       field[2] AS purchase_order_id,
       field[3] AS ingredient_id,
       try_cast(try_cast(field[4] AS DECIMAL(38, 0)) AS BIGINT) AS quantity_ordered,
       try_cast(field[5] AS DOUBLE) AS unit_cost,
       try_cast(field[6] AS DOUBLE) AS line_total,
       try_cast(try_cast(field[7] AS DECIMAL(38, 0)) AS BIGINT) AS quantity_received,
       try_cast(field[8] AS DATE) AS received_date,
       try_cast(field[9] AS TIMESTAMP) AS created_at
FROM record_verdicts
WHERE source = 'purchase_order_lines' AND reason IS NULL
