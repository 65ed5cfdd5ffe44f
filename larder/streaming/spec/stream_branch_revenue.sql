SELECT date, store_id, line_count, tot_rev, tot_prf
FROM branch_revenue_profit
JOIN (
    SELECT transaction_datetime::DATE AS date, store_id, count(*) AS line_count
    FROM fact_sales_transactions
    GROUP BY ALL
) USING (date, store_id)
