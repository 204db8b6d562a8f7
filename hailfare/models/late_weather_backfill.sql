WITH on_time AS (
    SELECT * FROM city_readings WHERE NOT is_late
    QUALIFY row_number() OVER (PARTITION BY weather_hour ORDER BY dt DESC, file_name DESC) = 1
)
SELECT vendorid, pickup_time, dropoff_time,
    earlier.weather_category AS old_category, later.weather_category AS new_category,
    earlier.temperature AS old_temperature, later.temperature AS new_temperature
FROM trips
JOIN hour_readings later ON later.weather_hour = hour_start
LEFT JOIN on_time earlier ON earlier.weather_hour = hour_start
WHERE earlier.file_name IS DISTINCT FROM later.file_name
