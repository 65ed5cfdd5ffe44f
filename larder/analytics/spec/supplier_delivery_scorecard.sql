SELECT supplier_id, supplier_name, count(DISTINCT purchase_order_id) AS order_count,
       count(*) FILTER (delivery_status = 'on_time') AS on_time_rows,
       count(*) FILTER (delivery_status = 'late') AS late_rows,
       count(*) FILTER (delivery_status = 'pending') AS pending_rows,
       avg((delivery_status = 'on_time')::INT) FILTER (received_date IS NOT NULL) AS on_time_rate,
       median(days_variance) FILTER (received_date IS NOT NULL) AS median_days_variance,
       sum(quantity_received) FILTER (counted)
           / nullif(sum(quantity_ordered) FILTER (counted), 0) AS fill_rate,
       ifnull(sum(line_total), 0) AS spend
FROM (
    SELECT *, received_date IS NOT NULL AND quantity_ordered IS NOT NULL
              AND quantity_received IS NOT NULL AS counted
    FROM fact_purchase_orders
)
LEFT JOIN dim_suppliers USING (supplier_id)
GROUP BY ALL
