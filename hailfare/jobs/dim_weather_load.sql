SELECT file_name, observed_at AS "timestamp", temperature, humidity, wind_speed, weather_condition,
    weather_category, CAST(hour(observed_at) AS INTEGER) AS "hour",
    CAST(dayofweek(observed_at) + 1 AS INTEGER) AS day_of_week, city
FROM file_readings
