SELECT count(*) AS trip_count,
    avg((trip_duration < 30)::INTEGER) AS share_under_30,
    avg((trip_duration BETWEEN 5 AND 15)::INTEGER) AS share_5_to_15,
    avg((trip_duration > 30)::INTEGER) AS share_over_30,
    avg(trip_duration) AS avg_duration, median(trip_duration) AS median_duration
FROM trips
