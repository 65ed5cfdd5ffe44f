SELECT transaction_id, product_id, transaction_datetime, quantity, unit_price,
       list_price, price_since,
       round((list_price - unit_price) * quantity, 6) AS discount
FROM fact_sales_transactions sale
LEFT JOIN LATERAL (
    SELECT selling_price AS list_price, updated_at AS price_since
    FROM raw_products
    WHERE product_id = sale.product_id AND updated_at <= sale.transaction_datetime
    ORDER BY updated_at DESC, selling_price
    LIMIT 1
) ON true
