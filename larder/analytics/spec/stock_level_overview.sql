SELECT store.store_id, store.store_name,
       count(*) FILTER (stock_status = 'LOW_STOCK') AS low_count,
       count(*) FILTER (stock_status = 'OPTIMAL') AS optimal_count,
       count(*) FILTER (stock_status = 'OVER_STOCK') AS over_count,
       count(item.ingredient_id) FILTER (stock_status IS NULL) AS unstocked_count,
       ifnull(sum(inventory_value), 0) AS inventory_value
FROM dim_stores store
LEFT JOIN dim_ingredients item ON true
LEFT JOIN stock_level_metrics USING (store_id, ingredient_id)
GROUP BY ALL
