-- The counts behind each store's mix of menu categories.
SELECT store_id, category, count(*) AS line_count
FROM fact_sales_transactions
JOIN dim_stores USING (store_id)
JOIN dim_products USING (product_id)
WHERE category IS NOT NULL
GROUP BY ALL
