SELECT field[1] AS purchase_order_id,
       field[2] AS store_id,
       field[3] AS supplier_id,
       try_cast(field[4] AS TIMESTAMP) AS order_date,
       try_cast(field[5] AS DATE) AS expected_delivery_date,
       field[6] AS status,
       try_cast(field[7] AS DOUBLE) AS total_amount,
       field[8] AS created_by,
       try_cast(field[9] AS TIMESTAMP) AS created_at
FROM record_verdicts
WHERE source = 'purchase_orders' AND reason IS NULL
