SELECT * EXCLUDE (supplier_batch_number, created_at)
FROM latest_snapshots
JOIN run_stamp ON true
