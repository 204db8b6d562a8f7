SELECT count(*) AS trip_count,
    CASE WHEN min(trip_distance) < max(trip_distance) AND min(tip_percent) < max(tip_percent)
        THEN corr(trip_distance, tip_percent) END AS correlation
FROM trips WHERE trip_distance IS NOT NULL AND tip_percent IS NOT NULL
