WITH stock AS (
    SELECT store_id, ingredient_id, ifnull(sum(quantity_change), 0) AS on_hand
    FROM fact_inventory_transactions
    WHERE store_id IS NOT NULL AND ingredient_id IS NOT NULL
    GROUP BY ALL
), receipts AS (
    SELECT store_id, ingredient_id, unit_cost, quantity_change AS received,
           sum(quantity_change) OVER (
               PARTITION BY store_id, ingredient_id
               ORDER BY transaction_date DESC, ledger_id DESC, unit_cost DESC
               ROWS UNBOUNDED PRECEDING
           ) - quantity_change AS newer
    FROM fact_inventory_transactions
    WHERE transaction_type IN ('purchase', 'transfer_in')
      AND quantity_change > 0 AND unit_cost IS NOT NULL
)
SELECT store_id, ingredient_id, on_hand,
       greatest(least(on_hand, ifnull(sum(received), 0)), 0) AS valued_quantity,
       ifnull(sum(least(received, on_hand - newer) * unit_cost) FILTER (newer < on_hand), 0)
           AS fifo_value
FROM stock
NATURAL LEFT JOIN receipts
GROUP BY 1, 2, 3
