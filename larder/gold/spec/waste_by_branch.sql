SELECT store_id, store_name, waste_date, sum(cost) AS tot_cost
FROM waste_movements
GROUP BY ALL
