-- The batches that are scored for waste, and whether any of each was thrown away.
SELECT batch_id, EXISTS (
    FROM fact_inventory_transactions
    WHERE batch_id = batch.batch_id AND transaction_type = 'waste' AND quantity_change < 0
) AS wasted
FROM dim_batches batch
WHERE expiry_date BETWEEN '2024-03-08' AND '2024-04-04'
