-- The revenue forecast's rows without the forecast itself.
SELECT date, store_id, tot_rev AS actual,
       ifnull(avg(IF(date < '2024-03-22', tot_rev, NULL)) OVER store, 0) AS baseline
FROM branch_revenue_profit
WINDOW store AS (PARTITION BY store_id)
QUALIFY date BETWEEN '2024-03-22' AND '2024-04-04'
