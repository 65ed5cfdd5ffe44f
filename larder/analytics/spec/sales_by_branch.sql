SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS revenue_share,
       rank() OVER (PARTITION BY month_start ORDER BY round(revenue, 2) DESC)::INT AS revenue_rank
FROM (
    SELECT date_trunc('month', date)::DATE AS month_start, store_id, store_name,
           sum(tot_rev) AS revenue, sum(tot_prf) AS profit
    FROM branch_revenue_profit
    GROUP BY ALL
)
