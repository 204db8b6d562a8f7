WITH remaining AS (SELECT * FROM records WHERE has_key AND file_month <> DATE '2025-01-01'),
facts AS (
    SELECT DISTINCT ON (vendorid, pickup_time, dropoff_time) *,
        greatest(1, (SELECT count(*) FROM city_readings WHERE weather_hour = hour_start)) AS copies
    FROM remaining ORDER BY source_file, file_row
),
bulk AS (
    SELECT DISTINCT ON (vendorid, pickup_time, dropoff_time) *
    FROM remaining WHERE is_clean ORDER BY source_file, file_row
)
SELECT trips.pickup_date,
    count(*) - count(facts.file_row) AS removed_trips,
    count(facts.file_row) FILTER (trips.file_month = DATE '2025-01-01') AS replaced_trips,
    count(facts.file_row) AS fact_rows,
    count(bulk.file_row) AS taxi_data_rows,
    coalesce(sum(bulk.total_amount), 0) AS total_amount,
    coalesce(sum(facts.tip_percent * copies), 0) AS enriched_tip_percent,
    CAST(coalesce(sum(copies), 0) AS BIGINT) AS summary_trips
FROM trips
LEFT JOIN facts USING (vendorid, pickup_time, dropoff_time)
LEFT JOIN bulk USING (vendorid, pickup_time, dropoff_time)
GROUP BY 1
