SELECT store.store_id, store_name, item.ingredient_id, ingredient_name, unit_of_measure, category,
       sum(quantity_remaining) AS total_quantity_on_hand, minimum_stock_level, maximum_stock_level,
       IF(total_quantity_on_hand < minimum_stock_level, 'LOW_STOCK',
          IF(total_quantity_on_hand > maximum_stock_level, 'OVER_STOCK', 'OPTIMAL'))
           AS stock_status,
       sum(quantity_remaining * batch.cost_per_unit) AS inventory_value,
       count(DISTINCT batch_id) AS batch_count
FROM (FROM dim_batches WHERE status <> 'EXPIRED') batch
LEFT JOIN dim_stores store ON store.store_id = batch.store_id
LEFT JOIN dim_ingredients item ON item.ingredient_id = batch.ingredient_id
GROUP BY 1, 2, 3, 4, 5, 6, 8, 9
