SELECT field[1] AS supplier_id,
       field[2] AS supplier_name,
       field[3] AS supplier_type,
       field[4] AS contact_person,
       field[5] AS phone,
       field[6] AS email,
       field[7] AS address,
       field[8] AS payment_terms,
       field[9] AS delivery_days,
       field[10] AS specialties,
       try_cast(field[11] AS BOOLEAN) AS is_active,
       try_cast(field[12] AS TIMESTAMP) AS created_at
FROM record_verdicts
WHERE source = 'suppliers' AND reason IS NULL
