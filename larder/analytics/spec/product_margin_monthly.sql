SELECT month_start, product_id, product_name, category, units, revenue,
       units * cost_price AS product_cost, revenue - product_cost AS gross_margin
FROM (
    SELECT date_trunc('month', transaction_datetime)::DATE AS month_start, product_id,
           sum(ifnull(quantity, 0))::BIGINT AS units, sum(ifnull(line_total, 0)) AS revenue
    FROM fact_sales_transactions
    WHERE product_id IS NOT NULL AND transaction_datetime IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN dim_products USING (product_id)
