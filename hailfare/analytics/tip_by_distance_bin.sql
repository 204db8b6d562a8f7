SELECT distance_bin, count(*) AS trip_count, count(tip_percent) AS tip_count,
    avg(tip_percent) AS avg_tip_percent
FROM trips GROUP BY 1
