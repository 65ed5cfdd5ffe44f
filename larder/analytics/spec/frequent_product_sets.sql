WITH RECURSIVE total AS (SELECT count(DISTINCT transaction_id) AS baskets FROM basket_items),
sets(products, transaction_id) AS (
    SELECT [product_id], transaction_id FROM basket_items
    UNION ALL
    SELECT list_append(products, product_id), transaction_id
    FROM sets
    JOIN basket_items USING (transaction_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(5, (FROM total) / 1000)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS basket_count, count(*) / (FROM total) AS support
FROM sets
WHERE len(products) > 1
GROUP BY products
