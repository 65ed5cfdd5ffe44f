SELECT strftime(date, 'RP%Y%m%d') AS rev_prf_id, date, sum(COLUMNS('^tot_'))
FROM branch_revenue_profit
GROUP BY date
