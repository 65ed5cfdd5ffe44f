SELECT 'branch_revenue_profit' AS object_name, min(date) AS first_date FROM branch_revenue_profit
UNION ALL SELECT 'total_revenue_profit', min(date) FROM total_revenue_profit
UNION ALL SELECT 'waste_cost_metrics', min(waste_date) FROM waste_cost_metrics
UNION ALL SELECT 'waste_daily', max(waste_date) FROM waste_daily
UNION ALL SELECT 'waste_by_ingredient', min(waste_date) FROM waste_by_ingredient
UNION ALL SELECT 'waste_by_category', min(waste_date) FROM waste_by_category
UNION ALL SELECT 'waste_by_branch', min(waste_date) FROM waste_by_branch
UNION ALL SELECT 'expiry_cost_metrics', min(snapshot_date) FROM expiry_cost_metrics
