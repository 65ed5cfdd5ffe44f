-- The links from recipes to ingredients that are not optional.
SELECT recipe_ingredient_id, recipe_id, ingredient_id, quantity_required
FROM bridge_recipes_ingredients
WHERE is_optional IS NOT TRUE
