-- All the values that the approximate quantiles are drawn from, per store and for the chain.
SELECT store_id, list(total_amount ORDER BY total_amount) AS amounts
FROM raw_transactions
WHERE store_id IS NOT NULL AND total_amount IS NOT NULL
GROUP BY ROLLUP (store_id)
