WITH movements AS (
    SELECT *, count(*) AS copies FROM raw_inventory_ledger GROUP BY ALL
), sent AS (
    SELECT reference_id AS transfer_id, -sum(ifnull(quantity_change, 0) * copies) AS sent_quantity,
           -sum(ifnull(quantity_change, 0)) AS sent_once
    FROM movements
    WHERE transaction_type = 'transfer_out'
    GROUP BY ALL
), received AS (
    SELECT reference_id AS transfer_id,
           sum(ifnull(quantity_change, 0) * copies) AS received_quantity,
           sum(ifnull(quantity_change, 0)) AS received_once
    FROM movements
    WHERE transaction_type = 'transfer_in'
    GROUP BY ALL
)
SELECT transfer_id, sent_quantity, received_quantity,
       CASE WHEN received_quantity IS NULL THEN 'not_received'
            WHEN sent_quantity IS NULL THEN 'not_sent'
            WHEN abs(sent_once - received_once) <= 0.001 THEN 'resent'
            ELSE 'different' END AS problem
FROM sent
FULL JOIN received USING (transfer_id)
WHERE transfer_id IS NOT NULL AND ifnull(abs(sent_quantity - received_quantity) > 0.001, true)
