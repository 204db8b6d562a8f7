-- A repeated or skipped time keeps the offset that was in force two hours earlier on the clock.
WITH clock AS (
    SELECT wall,
        timezone('America/New_York', wall) AS as_given,
        timezone('America/New_York', wall - INTERVAL 2 HOUR) + INTERVAL 2 HOUR AS as_before,
        timezone('UTC', CASE WHEN timezone('America/New_York', as_before) = wall
            THEN as_before ELSE as_given END) AS utc
    FROM (SELECT pickup_time AS wall FROM trips UNION SELECT dropoff_time FROM trips)
)
SELECT date_trunc('hour', pickup.utc) AS utc_hour, weather_category, count(*) AS trip_count,
    avg(date_diff('second', pickup.utc, dropoff.utc) / 60) AS avg_trip_duration
FROM trips
JOIN clock pickup ON pickup.wall = pickup_time
JOIN clock dropoff ON dropoff.wall = dropoff_time
LEFT JOIN hour_readings ON weather_hour = date_trunc('hour', pickup.utc)
GROUP BY 1, 2
