SELECT waste_date, store_id, category, count(*) AS movement_count, sum(cost) AS waste_cost
FROM waste_movements
GROUP BY ALL
