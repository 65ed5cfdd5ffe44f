SELECT DISTINCT ON (store_id)
       store_id, store_name, store_name || ' ' || city AS unique_name, address, suburb, city, state,
       postcode, formatted AS phone, manager_name, opening_date,
       config ->> 'profile' AS store_profile,
       round(try_cast(config ->> 'seating_capacity' AS DOUBLE))::BIGINT AS seating_capacity,
       try_cast(config ->> 'waste_rate' AS DOUBLE) AS waste_rate,
       fixed_profit_rate, run_stamp.*
FROM (SELECT *, try_cast(store_config AS JSON) AS config FROM raw_stores) s
JOIN formatted_phones ON typed IS NOT DISTINCT FROM s.phone
JOIN run_stamp ON true
WHERE is_active AND store_id IS NOT NULL
ORDER BY created_at DESC NULLS FIRST, store_name, address, suburb, city, state, postcode, s.phone,
         manager_name, opening_date, fixed_profit_rate, store_config
