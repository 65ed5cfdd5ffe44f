SELECT try_cast(field[1] AS DATE) AS date,
       field[2] AS date_display,
       try_cast(try_cast(field[3] AS DECIMAL(38, 0)) AS INT) AS year,
       try_cast(try_cast(field[4] AS DECIMAL(38, 0)) AS INT) AS quarter,
       try_cast(try_cast(field[5] AS DECIMAL(38, 0)) AS INT) AS month,
       field[6] AS month_name,
       field[7] AS month_abbr,
       try_cast(try_cast(field[8] AS DECIMAL(38, 0)) AS INT) AS day_of_week,
       field[9] AS day_of_week_name,
       field[10] AS day_of_week_abbr,
       field[11] AS season,
       try_cast(field[12] AS BOOLEAN) AS is_weekend,
       try_cast(field[13] AS BOOLEAN) AS is_holiday,
       field[14] AS holiday_name,
       try_cast(field[15] AS BOOLEAN) AS is_business_day,
       try_cast(field[16] AS BOOLEAN) AS is_today,
       try_cast(field[17] AS BOOLEAN) AS is_current_month,
       try_cast(field[18] AS BOOLEAN) AS is_current_quarter,
       try_cast(field[19] AS BOOLEAN) AS is_current_year,
       try_cast(try_cast(field[20] AS DECIMAL(38, 0)) AS BIGINT) AS days_from_today,
       field[21] AS weather
FROM record_verdicts
WHERE source = 'dates' AND reason IS NULL
