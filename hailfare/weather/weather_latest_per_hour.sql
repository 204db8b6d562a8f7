SELECT city, weather_hour, observed_at, temperature, humidity, wind_speed, weather_condition,
    count(*) OVER city_hour AS row_count
FROM feed_readings WHERE dt IS NOT NULL
WINDOW city_hour AS (PARTITION BY city, weather_hour)
QUALIFY row_number() OVER (city_hour ORDER BY dt DESC, file_name DESC) = 1
