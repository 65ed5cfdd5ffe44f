SELECT snapshot_date, store_id,
       row_number() OVER (
           PARTITION BY snapshot_date, store_id ORDER BY round(expiring_cost, 6) DESC, ingredient_id
       )::INT AS place,
       ingredient_id, ingredient_name, expiring_cost, remaining_quantity
FROM expiry_cost_metrics
WHERE expiring_cost > 0
QUALIFY place <= 5
