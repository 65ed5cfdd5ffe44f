-- The orders that are scored for lateness, and whether any of each came late.
SELECT purchase_order_id, bool_or(received_date > expected_delivery_date) AS was_late
FROM fact_purchase_orders
WHERE order_date IS NOT NULL AND expected_delivery_date IS NOT NULL AND received_date IS NOT NULL
GROUP BY ALL
HAVING min(order_date) >= '2024-03-01'
