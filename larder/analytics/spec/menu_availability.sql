WITH needs AS (
    SELECT product_id, ingredient_id, sum(quantity_required) AS need
    FROM (SELECT product_id, max(recipe_id) AS recipe_id FROM dim_recipes GROUP BY ALL)
    JOIN bridge_recipes_ingredients USING (recipe_id)
    WHERE is_optional IS NOT TRUE AND quantity_required > 0 AND ingredient_id IS NOT NULL
    GROUP BY ALL
), allowances AS (
    SELECT store_id, product_id, ingredient_id,
           floor(round(greatest(total_quantity_on_hand, 0) / need, 6))::BIGINT AS allowed
    FROM dim_stores
    JOIN dim_products ON true
    LEFT JOIN needs USING (product_id)
    LEFT JOIN stock_level_metrics USING (store_id, ingredient_id)
)
SELECT store_id, product_id, min(allowed) AS portions,
       first(ingredient_id ORDER BY allowed, ingredient_id) AS limiting_ingredient_id,
       count(*) FILTER (allowed = 0) AS missing_ingredients
FROM allowances
GROUP BY ALL
