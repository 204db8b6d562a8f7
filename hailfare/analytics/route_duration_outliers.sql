SELECT vendorid, pickup_time, dropoff_time, pulocationid, dolocationid, duration_seconds,
    quantile_cont(duration_seconds, 0.25) OVER route AS q1_seconds,
    quantile_cont(duration_seconds, 0.75) OVER route AS q3_seconds,
    CASE WHEN duration_seconds < q1_seconds - 1.5 * (q3_seconds - q1_seconds) THEN 'fast'
        WHEN duration_seconds > q3_seconds + 1.5 * (q3_seconds - q1_seconds) THEN 'slow' END AS side
FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY count(*) OVER route >= 8 AND side IS NOT NULL
