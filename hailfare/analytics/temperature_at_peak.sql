SELECT pickup_hour AS peak_hour,
    count(DISTINCT (vendorid, pickup_time, dropoff_time)) AS trip_count,
    count(*) AS enriched_rows, avg(temperature) AS avg_temperature
FROM pairs GROUP BY 1 ORDER BY trip_count DESC, peak_hour LIMIT 1
