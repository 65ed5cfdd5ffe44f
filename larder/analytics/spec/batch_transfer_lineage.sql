WITH RECURSIVE links AS (
    SELECT DISTINCT a.batch_id AS sender, b.batch_id AS receiver
    FROM raw_inventory_ledger a
    JOIN raw_inventory_ledger b USING (reference_id)
    WHERE a.transaction_type = 'transfer_out' AND b.transaction_type = 'transfer_in'
      AND a.batch_id <> b.batch_id
), paths(batches) AS (
    SELECT DISTINCT [sender] FROM links WHERE sender NOT IN (SELECT receiver FROM links)
    UNION ALL
    SELECT list_append(batches, receiver)
    FROM paths
    JOIN links ON sender = batches[-1]
    WHERE NOT list_contains(batches, receiver)
), reached AS (
    SELECT batches[1] AS origin_batch_id, batches[-1] AS batch_id,
           min(len(batches) - 1)::INT AS hops
    FROM paths
    GROUP BY ALL
)
SELECT reached.*, origin.supplier_batch_number AS lot, batch.store_id, batch.quantity_remaining
FROM reached
LEFT JOIN latest_snapshots origin ON origin.batch_id = origin_batch_id
LEFT JOIN latest_snapshots batch ON batch.batch_id = reached.batch_id
