WITH implied AS (
    SELECT date_trunc('week', transaction_datetime)::DATE AS week_start, store_id, ingredient_id,
           sum(quantity * quantity_required) AS expected
    FROM fact_sales_transactions
    JOIN (SELECT product_id, max(recipe_id) AS recipe_id FROM dim_recipes GROUP BY 1)
        USING (product_id)
    JOIN required_links USING (recipe_id)
    GROUP BY ALL
), used AS (
    SELECT date_trunc('week', transaction_date)::DATE AS week_start, store_id, ingredient_id,
           -sum(quantity_change) AS booked
    FROM fact_inventory_transactions
    WHERE transaction_type = 'usage'
    GROUP BY ALL
)
SELECT week_start, store_id, ingredient_id, ifnull(expected, 0) AS expected_usage,
       ifnull(booked, 0) AS booked_usage, round(booked_usage - expected_usage, 6) AS variance
FROM implied
NATURAL FULL JOIN used
WHERE week_start IS NOT NULL AND store_id IS NOT NULL AND ingredient_id IS NOT NULL
