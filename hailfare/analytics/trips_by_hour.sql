SELECT pickup_hour, count(*) AS trip_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_hour) AS INTEGER) AS busy_rank
FROM trips GROUP BY 1
