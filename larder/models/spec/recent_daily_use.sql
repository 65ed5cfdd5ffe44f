-- Each shelf's mean daily use over the four weeks before the run, which limits transfers to it.
SELECT store_id, ingredient_id, -sum(quantity_change) / 28 AS daily_use
FROM fact_inventory_transactions
WHERE transaction_type = 'usage' AND dw_date - transaction_date BETWEEN 1 AND 28
GROUP BY ALL
