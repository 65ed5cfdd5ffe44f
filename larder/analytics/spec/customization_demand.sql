SELECT product_id, order_source, count(*) AS line_count,
       avg((customization_no_rice IS TRUE)::INT) AS no_rice_share,
       avg((customization_extra_sauce IS TRUE)::INT) AS extra_sauce_share,
       first(customization_spice_level ORDER BY votes DESC, customization_spice_level)
           AS top_spice_level
FROM (
    SELECT *, count(customization_spice_level)
                  OVER (PARTITION BY product_id, order_source, customization_spice_level) AS votes
    FROM fact_sales_transactions
)
GROUP BY ALL
