WITH winners AS (
    SELECT DISTINCT ON (batch_id) *
    FROM (FROM raw_inventory_batches UNION ALL FROM bronze_inventory_batches)
    WHERE batch_id IS NOT NULL
    ORDER BY created_at DESC NULLS FIRST, 2, 3, 4, 5, 6, 7, 8, 9, 10
), same AS (FROM winners INTERSECT FROM latest_snapshots)
SELECT *, CASE WHEN batch_id IN (SELECT batch_id FROM same) THEN 'unchanged'
               WHEN batch_id IN (SELECT batch_id FROM latest_snapshots) THEN 'updated'
               ELSE 'inserted' END AS change_kind
FROM winners
