SELECT weather_class, count(*) AS trip_count, avg(trip_duration) AS avg_trip_duration,
    avg(tip_percent) AS avg_tip_percent
FROM pairs GROUP BY 1
