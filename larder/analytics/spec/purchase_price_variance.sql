SELECT date_trunc('month', received_date)::DATE AS month_start, line.supplier_id, ingredient_id,
       sum(quantity_received)::BIGINT AS quantity,
       sum(quantity_received * unit_cost) AS spend,
       sum(quantity_received * cost_per_unit) AS standard_cost,
       sum(quantity_received * (unit_cost - cost_per_unit)) AS price_variance
FROM fact_purchase_orders line
LEFT JOIN dim_ingredients USING (ingredient_id)
WHERE received_date IS NOT NULL AND quantity_received > 0 AND unit_cost IS NOT NULL
GROUP BY ALL
