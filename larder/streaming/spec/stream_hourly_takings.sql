SELECT store_id, date_trunc('hour', transaction_datetime) AS hour_start, count(*) AS sale_count,
       sum(ifnull(total_amount, 0)) AS takings, sum(ifnull(tax_amount, 0)) AS tax
FROM (
    SELECT DISTINCT ON (transaction_id) *
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL
    ORDER BY created_at DESC NULLS FIRST, 2, 3, 4, 5, 6, order_source, payment_info
)
WHERE store_id IS NOT NULL AND transaction_datetime IS NOT NULL
GROUP BY ALL
