WITH matched AS (
    SELECT pulocationid, hour_start, weather_class
    FROM trips JOIN hour_readings ON hour_start = weather_hour
),
classes AS (SELECT weather_class, count(DISTINCT hour_start) AS hour_count FROM matched GROUP BY 1),
rates AS (
    SELECT pulocationid, classes.weather_class, hour_count,
        count(*) FILTER (matched.weather_class = classes.weather_class) AS trip_count,
        trip_count / hour_count AS trips_per_hour
    FROM matched, classes WHERE pulocationid IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, trips_per_hour / nullif(
    max(trips_per_hour) FILTER (weather_class = 'Clear') OVER (PARTITION BY pulocationid), 0
) AS lift
FROM rates
