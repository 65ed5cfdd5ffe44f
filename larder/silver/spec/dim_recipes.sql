SELECT DISTINCT ON (recipe_id) * EXCLUDE (prep_time_minutes, serving_size, created_at, is_active)
FROM bronze_recipes
JOIN run_stamp ON true
WHERE recipe_id IS NOT NULL
ORDER BY created_at DESC NULLS FIRST, 2, 3, 4, 5
