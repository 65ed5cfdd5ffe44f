SELECT level, store_id, category, ingredient_id, sum(cost) AS waste_cost,
       sum(cost) / nullif((SELECT sum(cost) FROM waste_movements), 0) AS cost_share
FROM (
    SELECT 'total' AS level, cost FROM waste_movements
    UNION ALL BY NAME SELECT 'store' AS level, store_id, cost FROM waste_movements
    UNION ALL BY NAME SELECT 'category' AS level, category, cost FROM waste_movements
    UNION ALL BY NAME
    SELECT 'ingredient' AS level, category, ingredient_id, cost FROM waste_movements
    UNION ALL BY NAME
    SELECT 'store_category' AS level, store_id, category, cost FROM waste_movements
)
GROUP BY 1, 2, 3, 4
