SELECT DISTINCT ON (supplier_id)
       s.* EXCLUDE (payment_terms, delivery_days, specialties, is_active, created_at)
           REPLACE (formatted AS phone),
       run_stamp.*
FROM raw_suppliers s
JOIN formatted_phones ON typed IS NOT DISTINCT FROM s.phone
JOIN run_stamp ON true
WHERE is_active AND supplier_id IS NOT NULL
ORDER BY created_at DESC NULLS FIRST, supplier_name, supplier_type, contact_person, s.phone, email,
         address, payment_terms, delivery_days, specialties
