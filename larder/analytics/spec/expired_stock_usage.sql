SELECT batch_id, batch.store_id, batch.ingredient_id, expiry_date,
       count(*) AS movement_count, -sum(quantity_change) AS quantity_used,
       max(transaction_date - expiry_date)::INT AS most_days_over
FROM dim_batches batch
JOIN fact_inventory_transactions USING (batch_id)
WHERE transaction_type = 'usage' AND quantity_change < 0 AND transaction_date > expiry_date
GROUP BY ALL
