-- The ledger rows that count as waste, with their store's and ingredient's attributes.
SELECT date AS waste_date, store_id, store_name, ingredient_id, ingredient_name, category,
       ifnull(-transaction_value, 0) AS cost, ifnull(-quantity_change, 0) AS quantity
FROM fact_inventory_transactions
JOIN raw_dates ON date = transaction_date
JOIN dim_stores USING (store_id)
JOIN dim_ingredients USING (ingredient_id)
WHERE transaction_type = 'waste'
