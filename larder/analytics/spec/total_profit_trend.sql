SELECT date, tot_prf,
       avg(tot_prf) OVER (ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d,
       sum(tot_prf) OVER (PARTITION BY last_day(date) ORDER BY date) AS month_to_date,
       (SELECT tot_prf FROM total_revenue_profit WHERE date = today.date - 7) AS week_before
FROM total_revenue_profit today
