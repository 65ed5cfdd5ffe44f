SELECT strftime(date, '%Y%m%d') || store_id[5:] AS rev_prf_id, date, store_id, store_name,
       ifnull(revenue, 0) AS tot_rev, ifnull(revenue * fixed_profit_rate, 0) AS tot_prf
FROM (
    SELECT *, (
        SELECT sum(line_total)
        FROM fact_sales_transactions sale
        WHERE sale.store_id = dim_stores.store_id AND transaction_datetime::DATE = raw_dates.date
    ) AS revenue
    FROM raw_dates
    JOIN dim_stores ON true
)
