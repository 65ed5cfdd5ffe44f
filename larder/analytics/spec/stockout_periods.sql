WITH balances AS (
    SELECT DISTINCT store_id, ingredient_id, transaction_date AS day, dw_date,
           round(sum(ifnull(quantity_change, 0)) OVER so_far, 6) > 0 AS stocked
    FROM fact_inventory_transactions
    WHERE store_id IS NOT NULL AND ingredient_id IS NOT NULL AND transaction_date <= dw_date
    WINDOW so_far AS (PARTITION BY store_id, ingredient_id ORDER BY transaction_date)
), empty_days AS (
    SELECT *, min(IF(stocked, day, NULL)) OVER onward AS restocked_on
    FROM balances
    WINDOW onward AS (PARTITION BY store_id, ingredient_id ORDER BY day DESC)
    QUALIFY NOT stocked
)
SELECT store_id, ingredient_id, min(day) AS out_since, restocked_on,
       max(ifnull(restocked_on, dw_date) - day)::INT AS days_out
FROM empty_days
GROUP BY ALL
