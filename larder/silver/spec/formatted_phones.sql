-- Every phone number that occurs, as typed and as formatted.
SELECT typed,
       coalesce('+61 ' || rest[1:1] || ' ' || rest[2:5] || ' ' || rest[6:9], 'invalid') AS formatted
FROM (
    SELECT phone AS typed, array_to_string(regexp_extract_all(phone, '[0-9+]'), '') AS dialled,
           CASE WHEN dialled[1:3] = '+61' THEN dialled[4:]
                WHEN length(dialled) < 10 THEN NULL
                WHEN dialled[1:2] = '61' THEN dialled[3:]
                WHEN dialled[1:1] = '0' THEN dialled[2:] END AS rest
    FROM (SELECT phone FROM raw_stores UNION SELECT phone FROM raw_suppliers)
)
