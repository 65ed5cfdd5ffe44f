WITH receipts AS (
    SELECT *, date_trunc('month', received_date)::DATE AS month_start
    FROM raw_purchase_order_lines
    WHERE received_date IS NOT NULL
), prices AS (
    SELECT month_start, ingredient_id,
           sum(unit_cost * quantity_received) / sum(quantity_received) AS price
    FROM receipts
    WHERE unit_cost IS NOT NULL AND quantity_received > 0
    GROUP BY ALL
), costs AS (
    SELECT month_start, recipe_id, product_id, recipe_ingredient_id,
           quantity_required * ifnull(price, cost_per_unit) AS cost
    FROM dim_recipes
    JOIN (SELECT DISTINCT month_start FROM receipts) ON true
    LEFT JOIN required_links USING (recipe_id)
    LEFT JOIN prices USING (month_start, ingredient_id)
    LEFT JOIN dim_ingredients USING (ingredient_id)
)
SELECT month_start, recipe_id, product_id, count(recipe_ingredient_id) AS link_count,
       count(recipe_ingredient_id) - count(cost) AS unpriced_links,
       ifnull(sum(cost), 0) AS portion_cost
FROM costs
GROUP BY ALL
