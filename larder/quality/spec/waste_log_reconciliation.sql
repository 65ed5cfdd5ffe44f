SELECT *, CASE WHEN logged_quantity IS NULL THEN 'ledger_only'
               WHEN ledger_quantity IS NULL THEN 'log_only'
               WHEN abs(ledger_quantity - logged_quantity) <= 0.001 THEN 'matched'
               ELSE 'different' END AS outcome
FROM (
    SELECT transaction_date AS waste_date, store_id, ingredient_id,
           -sum(ifnull(quantity_change, 0)) AS ledger_quantity
    FROM fact_inventory_transactions
    WHERE transaction_type = 'waste'
    GROUP BY ALL
)
NATURAL FULL JOIN (
    SELECT waste_date, store_id, ingredient_id, sum(ifnull(quantity_wasted, 0)) AS logged_quantity
    FROM fact_waste_tracking
    GROUP BY ALL
)
WHERE store_id IS NOT NULL AND ingredient_id IS NOT NULL
