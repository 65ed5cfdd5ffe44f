SELECT store_id, order_source, payment_method, count(DISTINCT transaction_id) AS sale_count,
       count(*) AS line_count, ifnull(sum(line_total), 0) AS revenue,
       ifnull(sum(line_tax), 0) AS tax
FROM fact_sales_transactions
GROUP BY ALL
