WITH cells AS (
    SELECT date AS snapshot_date, store_id, store_name, ingredient_id, ingredient_name, category
    FROM raw_dates
    JOIN dim_stores ON true
    JOIN dim_ingredients ON true
), warnings AS (
    SELECT date AS snapshot_date, store_id, ingredient_id, batch_id, quantity_remaining,
           quantity_remaining * dim_batches.cost_per_unit AS cost
    FROM dim_batches
    JOIN dim_ingredients USING (ingredient_id)
    JOIN raw_dates ON expiry_date - date BETWEEN 0 AND expiry_countdown_days
)
SELECT cells.*, ifnull(sum(cost), 0) AS expiring_cost,
       ifnull(sum(quantity_remaining), 0) AS remaining_quantity,
       count(batch_id) AS batch_count_near_expiry, processed_at
FROM cells
NATURAL LEFT JOIN warnings
JOIN run_stamp ON true
GROUP BY ALL
