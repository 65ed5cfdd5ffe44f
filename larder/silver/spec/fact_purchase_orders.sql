SELECT purchase_order_line_id, purchase_order_id, store_id, supplier_id, ingredient_id,
       quantity_ordered, quantity_received, unit_cost, line_total, order_date,
       expected_delivery_date, received_date,
       (ifnull(received_date, dw_date) - expected_delivery_date)::INT AS days_variance,
       IF(received_date IS NULL, 'pending',
          IF(days_variance <= 0, 'on_time', 'late')) AS delivery_status,
       status, run_stamp.*
FROM raw_purchase_orders
LEFT JOIN raw_purchase_order_lines USING (purchase_order_id)
JOIN run_stamp ON true
WHERE purchase_order_id IS NOT NULL
