SELECT city, weather_hour,
    count(*) FILTER (NOT is_late) AS on_time_count, count(*) FILTER (is_late) AS late_count,
    avg(temperature) FILTER (NOT is_late) AS avg_temperature,
    max(wind_speed) FILTER (NOT is_late) AS max_wind_speed
FROM (SELECT DISTINCT * FROM feed_readings WHERE city IS NOT NULL AND dt IS NOT NULL)
GROUP BY 1, 2
