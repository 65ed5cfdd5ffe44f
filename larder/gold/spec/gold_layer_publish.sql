SELECT report, row_count, ifnull(amount, 0) AS amount
FROM (
    SELECT 'branch_revenue_profit', count(*), sum(tot_rev) FROM branch_revenue_profit
    UNION ALL SELECT 'total_revenue_profit', count(*), sum(tot_rev) FROM total_revenue_profit
    UNION ALL SELECT 'waste_cost_metrics', count(*), sum(waste_cost) FROM waste_cost_metrics
    UNION ALL SELECT 'waste_daily', count(*), sum(tot_cost) FROM waste_daily
    UNION ALL SELECT 'waste_by_ingredient', count(*), sum(tot_cost) FROM waste_by_ingredient
    UNION ALL SELECT 'waste_by_category', count(*), sum(tot_cost) FROM waste_by_category
    UNION ALL SELECT 'waste_by_branch', count(*), sum(tot_cost) FROM waste_by_branch
    UNION ALL SELECT 'expiry_cost_metrics', count(*), sum(expiring_cost) FROM expiry_cost_metrics
    UNION ALL SELECT 'stock_level_metrics', count(*), sum(inventory_value) FROM stock_level_metrics
) AS reports(report, row_count, amount)
