SELECT * EXCLUDE (reference_id, transaction_date, created_at),
       quantity_change * unit_cost AS transaction_value, transaction_date
FROM bronze_inventory_ledger
WHERE ledger_id IS NOT NULL AND transaction_date IS NOT NULL
