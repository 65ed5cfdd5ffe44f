-- The demand forecast's rows without the forecast itself.
SELECT store_id, ingredient_id,
       ifnull(-sum(quantity_change) FILTER (day BETWEEN 0 AND 6), 0) AS actual,
       ifnull(-sum(quantity_change) FILTER (day BETWEEN -28 AND -1), 0) / 4 AS baseline
FROM (SELECT store_id, ingredient_id FROM dim_stores JOIN dim_ingredients ON true)
LEFT JOIN (
    SELECT *, transaction_date - DATE '2024-03-29' AS day
    FROM fact_inventory_transactions
    WHERE transaction_type = 'usage'
) USING (store_id, ingredient_id)
GROUP BY ALL
