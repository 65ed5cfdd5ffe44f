SELECT date, store_id, ingredient_id,
       ifnull(sum(quantity_change) FILTER (transaction_date = date), 0) AS net_change,
       ifnull(sum(quantity_change), 0) AS closing_quantity
FROM fact_inventory_transactions
JOIN raw_dates ON transaction_date <= date
WHERE store_id IS NOT NULL AND ingredient_id IS NOT NULL
GROUP BY ALL
