WITH shelves AS (
    SELECT store_id, item.*,
           (SELECT ifnull(sum(quantity_remaining), 0) FROM dim_batches
            WHERE store_id = store.store_id AND ingredient_id = item.ingredient_id
              AND status <> 'EXPIRED') AS on_hand,
           (SELECT ifnull(sum(quantity_ordered), 0)::BIGINT FROM fact_purchase_orders
            WHERE store_id = store.store_id AND ingredient_id = item.ingredient_id
              AND received_date IS NULL AND status IS DISTINCT FROM 'CANCELLED') AS on_order
    FROM dim_stores store
    JOIN dim_ingredients item ON true
)
SELECT store_id, ingredient_id, supplier_id, on_hand, on_order,
       IF(maximum_stock_level IS NULL, NULL,
          greatest(ceil(maximum_stock_level - on_hand - on_order), 0))::BIGINT AS order_quantity
FROM shelves
WHERE on_hand + on_order < minimum_stock_level
