SELECT date_trunc('week', date)::DATE AS week_start, store_id, sum(tot_rev) AS revenue,
       ifnull(sum(tot_cost), 0) AS waste_cost,
       IF(revenue > 0.005, waste_cost / revenue, NULL) AS waste_share, waste_rate
FROM branch_revenue_profit
JOIN dim_stores USING (store_id)
LEFT JOIN (SELECT waste_date AS date, store_id, tot_cost FROM waste_by_branch)
    USING (date, store_id)
GROUP BY 1, 2, 6
