-- The true numbers behind the approximate counts of sales per product and week.
SELECT product_id, date_trunc('week', transaction_datetime)::DATE AS week_start,
       count(*) AS line_count, count(DISTINCT transaction_id) AS sales
FROM fact_sales_transactions
WHERE product_id IS NOT NULL AND transaction_datetime IS NOT NULL
GROUP BY CUBE (product_id, week_start)
