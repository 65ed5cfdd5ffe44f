SELECT store_profile, is_business_day, weather_description, count(*) AS store_days,
       avg(tot_rev) AS mean_revenue, avg(tot_rev) / nullif(any_value(usual), 0) AS revenue_index
FROM (
    SELECT *, avg(tot_rev) OVER (PARTITION BY store_profile, is_business_day) AS usual
    FROM branch_revenue_profit
    JOIN dim_stores USING (store_id)
    JOIN dim_date USING (date)
)
GROUP BY ALL
