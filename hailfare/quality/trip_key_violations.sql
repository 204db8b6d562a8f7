SELECT vendorid, pickup_time, dropoff_time,
    CASE WHEN has_key THEN 'repeated_key' ELSE 'null_key' END AS violation,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    count(DISTINCT (fare_amount + 0, tip_amount + 0, total_amount + 0)) AS amount_versions
FROM records GROUP BY vendorid, pickup_time, dropoff_time, has_key
HAVING NOT has_key OR count(*) > 1
