SELECT *
FROM bronze_waste_tracking
JOIN run_stamp ON true
WHERE waste_id IS NOT NULL AND waste_date IS NOT NULL
