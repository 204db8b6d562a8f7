SELECT vendorid, pickup_time, dropoff_time,
    CAST(sum(date_diff('second', greatest(pickup_time, weather_hour),
        least(dropoff_time, weather_hour + INTERVAL 1 HOUR))) AS BIGINT) AS rain_seconds,
    count(*) AS rainy_hours, rain_seconds / duration_seconds AS rain_share
FROM trips JOIN hour_readings
    ON weather_hour < dropoff_time AND weather_hour + INTERVAL 1 HOUR > pickup_time
WHERE weather_class = 'Rainy' AND dropoff_time > pickup_time
GROUP BY vendorid, pickup_time, dropoff_time, duration_seconds
