SELECT DISTINCT ON (product_id)
       product_id, product_name, category, cost_price, selling_price,
       ifnull(selling_price - cost_price, 0) AS gross_profit,
       IF(selling_price <> 0, round(gross_profit / selling_price * 100, 2), NULL)
           AS profit_margin_pct,
       prep_time_minutes,
       round(try_cast(details ->> '$.nutritional_info.calories' AS DOUBLE))::BIGINT AS calories,
       try_cast(details ->> '$.nutritional_info.carbs' AS DOUBLE) AS carbs,
       try_cast(details ->> '$.nutritional_info.protein' AS DOUBLE) AS protein,
       round(try_cast(details ->> 'spice_level' AS DOUBLE))::BIGINT AS spice_level,
       try_cast(details ->> 'popularity_score' AS DOUBLE) AS popularity_score,
       run_stamp.*
FROM (SELECT *, try_cast(product_details AS JSON) AS details FROM raw_products)
JOIN run_stamp ON true
WHERE product_id IS NOT NULL
ORDER BY updated_at DESC NULLS FIRST, product_name, category, cost_price, selling_price,
         prep_time_minutes, is_available, created_at, product_details
