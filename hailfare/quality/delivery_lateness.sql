WITH delivered AS (
    SELECT CAST(date_trunc('month', pickup_time) AS DATE) AS pickup_month,
        CAST(date_diff('month', pickup_month, min(file_month)) AS INTEGER) AS months_late
    FROM records WHERE has_key GROUP BY vendorid, pickup_time, dropoff_time
)
SELECT pickup_month, months_late, count(*) AS trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_month) AS share,
    sum(trip_count) OVER (PARTITION BY pickup_month ORDER BY months_late)
        / sum(trip_count) OVER (PARTITION BY pickup_month) AS share_so_far
FROM delivered GROUP BY 1, 2
