SELECT *,
       lag(quantity_after, 1, 0) OVER (
           PARTITION BY batch_id
           ORDER BY transaction_date, ledger_id, quantity_change, quantity_after
       ) AS previous_after,
       quantity_after - previous_after - quantity_change AS gap
FROM (SELECT DISTINCT batch_id, transaction_date, ledger_id, quantity_change, quantity_after
      FROM raw_inventory_ledger)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY abs(gap) > 0.001
