SELECT l.* EXCLUDE (reference_id, transaction_date, created_at),
       quantity_change * unit_cost AS transaction_value, transaction_date, run_stamp.*
FROM raw_inventory_ledger l
JOIN run_stamp ON true
WHERE ledger_id IS NOT NULL AND transaction_date IS NOT NULL
