WITH sales AS (
    SELECT transaction_datetime::DATE AS date, store_id, line_total,
           new_header OR new_line AS is_new
    FROM (SELECT *, false AS new_header FROM raw_transactions
          UNION ALL SELECT *, true FROM bronze_transactions)
    JOIN (SELECT *, false AS new_line FROM raw_transaction_lines
          UNION ALL SELECT *, true FROM bronze_transaction_lines) USING (transaction_id)
)
SELECT date, store_id, ifnull(sum(line_total), 0) AS tot_rev,
       ifnull(sum(line_total) * any_value(fixed_profit_rate), 0) AS tot_prf,
       count(*) FILTER (is_new) AS added_lines
FROM raw_dates
JOIN dim_stores ON true
LEFT JOIN sales USING (date, store_id)
GROUP BY ALL
