SELECT snapshot_date, category, sum(expiring_cost) AS expiring_cost,
       sum(batch_count_near_expiry)::BIGINT AS batch_count,
       count(DISTINCT store_id) FILTER (expiring_cost > 0) AS stores_affected
FROM expiry_cost_metrics
GROUP BY ALL
