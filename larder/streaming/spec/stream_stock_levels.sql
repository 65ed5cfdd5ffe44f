SELECT store_id, ingredient_id, batch_count, total_quantity_on_hand, stock_status
FROM stock_level_metrics
WHERE store_id IS NOT NULL AND ingredient_id IS NOT NULL
