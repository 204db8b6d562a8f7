SELECT file_name, observed_at AS "timestamp", temperature, humidity, pressure, wind_speed,
    weather_category, city
FROM file_readings
