"""Daily revenue and profit. Profit is a store's pre-tax revenue times its fixed profit rate."""

from __future__ import annotations

from larder.gold.report import Report

# Pre-aggregate sales before joining to stores. The calendar is collected into one array (at most
# 366 dates a year) and exploded per store; the hint provides parallelism for the exploded rows.
BRANCH_REVENUE_PROFIT = Report(
    name="branch_revenue_profit",
    comment="Revenue and profit of every store on every calendar day",
    query="""
        WITH sales AS (
            SELECT to_date(transaction_datetime) AS date, store_id, sum(line_total) AS revenue
            FROM {fact_sales_transactions}
            GROUP BY ALL
        ),
        store_days AS (
            SELECT *, explode((SELECT collect_set(date) FROM {dim_date})) AS date
            FROM (SELECT /*+ REPARTITION({tasks} store_id) */ * FROM {dim_stores})
        )
        SELECT concat(date_format(date, 'yyyyMMdd'), substring(store_id, 5)) AS rev_prf_id,
               date, store_id, store_name,
               coalesce(revenue, 0) AS tot_rev,
               coalesce(revenue * fixed_profit_rate, 0) AS tot_prf
        FROM store_days
        LEFT JOIN sales USING (date, store_id)""",
    amount="tot_rev",
    order=("date", "store_id"),
)

TOTAL_REVENUE_PROFIT = Report(
    name="total_revenue_profit",
    comment="Revenue and profit of the whole chain on every calendar day",
    query="""
        SELECT concat('RP', date_format(date, 'yyyyMMdd')) AS rev_prf_id, date,
               sum(tot_rev) AS tot_rev, sum(tot_prf) AS tot_prf
        FROM {branch_revenue_profit}
        GROUP BY date""",
    amount="tot_rev",
    order=("date",),
)
