WITH objects AS (
    SELECT column_name, try_cast(text AS JSON) AS document, count(*) AS copies,
           sum(count(*)) OVER (PARTITION BY column_name) AS all_objects
    FROM (
        SELECT 'store_config', store_config FROM raw_stores
        UNION ALL SELECT 'product_details', product_details FROM raw_products
        UNION ALL SELECT 'weather', weather FROM raw_dates
        UNION ALL SELECT 'payment_info', payment_info FROM raw_transactions
        UNION ALL SELECT 'customization', customization FROM raw_transaction_lines
    ) AS documents(column_name, text)
    WHERE json_type(try_cast(text AS JSON)) = 'OBJECT'
    GROUP BY 1, 2
), members AS (
    SELECT objects.*, member.key AS json_key, arg_max(member.type, member.id) AS kind
    FROM objects, json_each(document) AS member
    GROUP BY ALL
)
SELECT column_name, json_key,
       CASE WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(kind)
            WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'NULL' THEN 'json_null'
            ELSE 'number' END AS value_type,
       sum(copies)::BIGINT AS row_count, sum(copies) / any_value(all_objects) AS share
FROM members
GROUP BY ALL
