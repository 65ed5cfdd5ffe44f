-- The files and fields of each source. A number after a type limits its characters or digits.
SELECT source, string_split(files, ' ') AS file_names,
       regexp_split_to_array(fields, '\s+') AS layout
FROM (VALUES
    ('ingredients', 'ingredients.csv',
     'ingredient_id ingredient_name category unit_of_measure cost_per_unit:double supplier_id
      shelf_life_days:integer minimum_stock_level:integer maximum_stock_level:integer
      is_perishable:boolean storage_requirements created_at:time is_active:boolean
      expiry_countdown_days:integer'),
    ('inventory_ledger', 'inventory_ledger_part1.csv inventory_ledger_part2.csv',
     'ledger_id store_id ingredient_id batch_id transaction_type quantity_change:double
      quantity_after:double unit_cost:double reference_id transaction_date:date created_at:date'),
    ('inventory_batches', 'inventory_batches.csv',
     'batch_id store_id ingredient_id quantity_received:integer quantity_remaining:double
      cost_per_unit:double received_date:date expiry_date:date supplier_batch_number status
      created_at:date'),
    ('products', 'products.csv',
     'product_id product_name category cost_price:double selling_price:double
      prep_time_minutes:integer is_available:boolean product_details:json created_at:time
      updated_at:time'),
    ('purchase_order_lines', 'purchase_order_lines.csv',
     'purchase_order_line_id purchase_order_id ingredient_id quantity_ordered:integer
      unit_cost:double line_total:double quantity_received:integer received_date:date
      created_at:time'),
    ('purchase_orders', 'purchase_orders.csv',
     'purchase_order_id store_id supplier_id order_date:time expected_delivery_date:date status
      total_amount:double created_by created_at:time'),
    ('recipe_ingredients', 'recipe_ingredients.csv',
     'recipe_ingredient_id recipe_id ingredient_id quantity_required:double unit_of_measure
      is_optional:boolean notes created_at:time'),
    ('recipes', 'recipes.csv',
     'recipe_id product_id recipe_name version:integer instructions prep_time_minutes:integer
      serving_size:integer created_at:time is_active:boolean'),
    ('stores', 'stores.csv',
     'store_id store_name address suburb city state postcode:integer phone manager_name
      opening_date:date store_config:json created_at:time is_active:boolean
      fixed_profit_rate:double'),
    ('suppliers', 'suppliers.csv',
     'supplier_id supplier_name supplier_type contact_person phone email address payment_terms
      delivery_days:json specialties:json is_active:boolean created_at:time'),
    ('transaction_lines', 'transaction_lines.csv',
     'transaction_id product_id quantity:integer unit_price:double line_total:double
      customization:json preparation_notes created_at:time'),
    ('transactions', 'transactions.csv',
     'transaction_id store_id staff_id transaction_datetime:time total_amount:double
      tax_amount:double payment_info:json order_source created_at:time'),
    ('dates', 'dim_date_with_weather.csv',
     'date:date date_display:text:20 year:integer:4 quarter:integer:1 month:integer:2
      month_name:text:20 month_abbr:text:3 day_of_week:integer:1 day_of_week_name:text:20
      day_of_week_abbr:text:3 season:text:10 is_weekend:boolean is_holiday:boolean
      holiday_name:text:100 is_business_day:boolean is_today:boolean is_current_month:boolean
      is_current_quarter:boolean is_current_year:boolean days_from_today:integer weather:json'),
    ('waste_tracking', 'waste_tracking.csv',
     'waste_id store_id ingredient_id batch_id waste_date:date quantity_wasted:double
      unit_cost:double total_cost:double waste_reason reported_by')
) AS sources(source, files, fields)
