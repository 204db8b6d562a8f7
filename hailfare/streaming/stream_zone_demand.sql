SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS ride_count
FROM (
    SELECT DISTINCT vendorid, pickup_time, dropoff_time, pulocationid,
        time_bucket(INTERVAL 15 MINUTE, pickup_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM records WHERE has_key AND pulocationid IS NOT NULL
) GROUP BY 1, 2
