SELECT entity, entity_id, phone AS phone_raw, formatted AS phone
FROM (
    SELECT 'store' AS entity, store_id AS entity_id, phone FROM raw_stores
    UNION ALL
    SELECT 'supplier', supplier_id, phone FROM raw_suppliers
)
JOIN formatted_phones ON typed IS NOT DISTINCT FROM phone
