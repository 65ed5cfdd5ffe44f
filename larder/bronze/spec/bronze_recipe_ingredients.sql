SELECT field[1] AS recipe_ingredient_id,
       field[2] AS recipe_id,
       field[3] AS ingredient_id,
       try_cast(field[4] AS DOUBLE) AS quantity_required,
       field[5] AS unit_of_measure,
       try_cast(field[6] AS BOOLEAN) AS is_optional,
       field[7] AS notes,
       try_cast(field[8] AS TIMESTAMP) AS created_at
FROM record_verdicts
WHERE source = 'recipe_ingredients' AND reason IS NULL
