SELECT pickup_date, pickup_hour AS peak_hour, count(*) AS trip_count,
    (SELECT avg(temperature) FROM city_readings WHERE weather_hour = hour_start) AS avg_temperature
FROM trips GROUP BY pickup_date, pickup_hour, hour_start
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, pickup_hour) = 1
