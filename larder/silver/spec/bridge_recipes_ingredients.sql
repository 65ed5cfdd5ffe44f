SELECT * EXCLUDE (created_at)
FROM bronze_recipe_ingredients
JOIN run_stamp ON true
WHERE recipe_ingredient_id IS NOT NULL
