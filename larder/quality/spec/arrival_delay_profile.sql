WITH delays(source, days_late) AS (
    SELECT 'transactions', created_at::DATE - transaction_datetime::DATE FROM raw_transactions
    UNION ALL SELECT 'inventory_ledger', created_at - transaction_date FROM raw_inventory_ledger
    UNION ALL SELECT 'purchase_orders', created_at::DATE - order_date::DATE FROM raw_purchase_orders
)
SELECT DISTINCT source, days_late::INT AS days_late,
       count(*) OVER (PARTITION BY source, days_late) AS row_count,
       cume_dist() OVER (PARTITION BY source ORDER BY days_late) AS arrived_share
FROM delays
WHERE days_late IS NOT NULL
