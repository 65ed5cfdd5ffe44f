SELECT waste_movements.* EXCLUDE (cost, quantity),
       sum(cost) AS waste_cost, sum(quantity) AS total_wasted,
       IF(sum(quantity) = 0, 0, sum(cost) / sum(quantity)) AS avg_cost_per_unit, processed_at
FROM waste_movements
JOIN run_stamp ON true
GROUP BY ALL
