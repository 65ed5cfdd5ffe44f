SELECT transaction_id, store_id, staff_id, product_id, transaction_datetime, quantity, unit_price,
       line_total,
       IF(total_amount <> 0, tax_amount * (line_total / total_amount), NULL) AS line_tax,
       line_total + line_tax AS line_total_with_tax,
       order_source, preparation_notes,
       wishes ->> 'spice_level' AS customization_spice_level,
       try_cast(wishes ->> 'no_rice' AS BOOLEAN) AS customization_no_rice,
       try_cast(wishes ->> 'extra_sauce' AS BOOLEAN) AS customization_extra_sauce,
       payment ->> 'method' AS payment_method,
       payment ->> 'card_type' AS payment_card_type,
       payment ->> 'mobile_pay_provider' AS payment_mobile_provider,
       run_stamp.*
FROM (SELECT *, try_cast(payment_info AS JSON) AS payment FROM raw_transactions)
JOIN (SELECT *, try_cast(customization AS JSON) AS wishes FROM raw_transaction_lines)
    USING (transaction_id)
JOIN run_stamp ON true
