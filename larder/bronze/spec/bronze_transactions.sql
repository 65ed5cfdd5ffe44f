SELECT field[1] AS transaction_id,
       field[2] AS store_id,
       field[3] AS staff_id,
       try_cast(field[4] AS TIMESTAMP) AS transaction_datetime,
       try_cast(field[5] AS DOUBLE) AS total_amount,
       try_cast(field[6] AS DOUBLE) AS tax_amount,
       field[7] AS payment_info,
       field[8] AS order_source,
       try_cast(field[9] AS TIMESTAMP) AS created_at
FROM record_verdicts
WHERE source = 'transactions' AND reason IS NULL
