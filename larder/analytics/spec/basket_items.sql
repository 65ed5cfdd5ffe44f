-- Each product of each sale, once.
SELECT DISTINCT transaction_id, product_id
FROM raw_transaction_lines
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
