-- The winning snapshot of each batch, with all its source columns.
SELECT DISTINCT ON (batch_id) *
FROM raw_inventory_batches
WHERE batch_id IS NOT NULL
ORDER BY created_at DESC NULLS FIRST, 2, 3, 4, 5, 6, 7, 8, 9, 10
