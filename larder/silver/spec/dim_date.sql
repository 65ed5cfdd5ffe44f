WITH unpacked AS (SELECT * REPLACE (try_cast(weather AS JSON) AS weather) FROM raw_dates),
-- The WMO weather interpretation codes that the calendar describes.
codes(code, words) AS (VALUES
    (0, 'clear sky'), (1, 'mainly clear'), (2, 'partly cloudy'), (3, 'overcast'),
    (45, 'fog'), (48, 'depositing rime fog'),
    (51, 'light drizzle'), (53, 'moderate drizzle'), (55, 'dense drizzle'),
    (61, 'slight rain'), (63, 'moderate rain'), (65, 'heavy rain'),
    (71, 'slight snow'), (73, 'moderate snow'), (75, 'heavy snow'),
    (80, 'slight rain showers'), (81, 'moderate rain showers'), (82, 'violent rain showers'),
    (95, 'thunderstorm'), (96, 'thunderstorm with slight hail'),
    (99, 'thunderstorm with heavy hail')
)
SELECT unpacked.* EXCLUDE (weather),
       try_cast(weather ->> 'temp_max_c' AS DOUBLE) AS max_temp,
       try_cast(weather ->> 'temp_min_c' AS DOUBLE) AS min_temp,
       try_cast(weather ->> 'temp_mean_c' AS DOUBLE) AS mean_temp,
       try_cast(weather ->> 'precipitation_mm' AS DOUBLE) AS precipitation_mm,
       coalesce(words, 'unknown') AS weather_description
FROM unpacked
LEFT JOIN codes ON code = round(try_cast(weather ->> 'weather_code' AS DOUBLE))
