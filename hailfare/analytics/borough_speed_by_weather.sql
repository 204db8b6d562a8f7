WITH speeds AS (
    SELECT borough, weather_class, count(*) AS trip_count,
        sum(trip_distance) / sum(trip_duration) * 60 AS speed
    FROM trips JOIN true_hours USING (hour_start) LEFT JOIN taxi_zones ON locationid = pulocationid
    WHERE trip_distance > 0 AND trip_distance <= 100 AND trip_duration BETWEEN 1 AND 180
    GROUP BY 1, 2
)
SELECT *,
    speed / max(speed) FILTER (weather_class = 'Clear') OVER (PARTITION BY borough)
        AS relative_speed
FROM speeds
