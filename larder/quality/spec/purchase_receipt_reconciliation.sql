WITH received AS (
    SELECT purchase_order_id, ingredient_id,
           sum(ifnull(quantity_received, 0)::DOUBLE * copies) AS received_quantity,
           sum(ifnull(quantity_received, 0)::DOUBLE) AS received_once
    FROM (SELECT *, count(*) AS copies FROM raw_purchase_order_lines GROUP BY ALL)
    WHERE received_date IS NOT NULL
    GROUP BY ALL
), booked AS (
    SELECT reference_id AS purchase_order_id, ingredient_id,
           sum(ifnull(quantity_change, 0) * copies) AS booked_quantity,
           sum(ifnull(quantity_change, 0)) AS booked_once
    FROM (SELECT *, count(*) AS copies FROM raw_inventory_ledger GROUP BY ALL)
    WHERE transaction_type = 'purchase'
    GROUP BY ALL
)
SELECT purchase_order_id, ingredient_id, received_quantity, booked_quantity,
       CASE WHEN booked_quantity IS NULL THEN 'not_booked'
            WHEN received_quantity IS NULL THEN 'not_received'
            WHEN abs(received_once - booked_once) <= 0.001 THEN 'resent'
            ELSE 'different' END AS problem
FROM received
FULL JOIN booked USING (purchase_order_id, ingredient_id)
WHERE purchase_order_id IS NOT NULL AND ingredient_id IS NOT NULL
  AND ifnull(abs(received_quantity - booked_quantity) > 0.001, true)
