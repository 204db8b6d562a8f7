SELECT city, observed_at, file_name, temperature, wind_speed, weather_category
FROM revised_readings QUALIFY dt = max(dt) OVER (PARTITION BY city)
