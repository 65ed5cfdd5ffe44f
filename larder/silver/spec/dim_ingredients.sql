SELECT DISTINCT ON (ingredient_id) * EXCLUDE (created_at, is_active)
FROM raw_ingredients
JOIN run_stamp ON true
WHERE is_active AND ingredient_id IS NOT NULL
ORDER BY created_at DESC NULLS FIRST, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12
