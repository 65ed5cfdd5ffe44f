WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month_start, store_id,
           round(sum(tot_rev), 6) AS revenue
    FROM branch_revenue_profit
    GROUP BY ALL
), placed AS (
    SELECT month_start, store_id, revenue, transaction_value AS value,
           CASE WHEN transaction_date < month_start THEN 'before'
                WHEN transaction_date > last_day(month_start) THEN 'after'
                WHEN transaction_type IN ('purchase', 'usage', 'waste') THEN transaction_type
                WHEN transaction_type IN ('transfer_in', 'transfer_out') THEN 'transfer'
                ELSE 'other' END AS place
    FROM months
    LEFT JOIN fact_inventory_transactions USING (store_id)
), closed AS (
    SELECT month_start, store_id,
           round(ifnull(sum(value) FILTER (place = 'before'), 0), 6) AS opening_value,
           round(ifnull(sum(value) FILTER (place = 'purchase'), 0), 6) AS purchase_value,
           round(ifnull(sum(value) FILTER (place = 'transfer'), 0), 6) AS transfer_value,
           round(ifnull(sum(value) FILTER (place = 'usage'), 0), 6) AS usage_value,
           round(ifnull(sum(value) FILTER (place = 'waste'), 0), 6) AS waste_value,
           round(ifnull(sum(value) FILTER (place = 'other'), 0), 6) AS other_value,
           round(ifnull(sum(value) FILTER (place != 'after'), 0), 6) AS closing_value,
           revenue
    FROM placed
    GROUP BY ALL
)
SELECT *, IF(revenue > 0.005, -(usage_value + waste_value) / revenue, NULL) AS food_cost_share
FROM closed
