WITH latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY vendorid, pickup_time, dropoff_time
        ORDER BY source_file DESC, file_row DESC) = 1
)
SELECT vendorid, pickup_time, dropoff_time,
    concat_ws(',',
        CASE WHEN a.passenger_count IS DISTINCT FROM b.passenger_count THEN 'passenger_count' END,
        CASE WHEN a.trip_distance IS DISTINCT FROM b.trip_distance THEN 'trip_distance' END,
        CASE WHEN a.pulocationid IS DISTINCT FROM b.pulocationid THEN 'pulocationid' END,
        CASE WHEN a.dolocationid IS DISTINCT FROM b.dolocationid THEN 'dolocationid' END,
        CASE WHEN a.payment_type IS DISTINCT FROM b.payment_type THEN 'payment_type' END,
        CASE WHEN a.fare_amount IS DISTINCT FROM b.fare_amount THEN 'fare_amount' END,
        CASE WHEN a.tip_amount IS DISTINCT FROM b.tip_amount THEN 'tip_amount' END,
        CASE WHEN a.total_amount IS DISTINCT FROM b.total_amount THEN 'total_amount' END
    ) AS changed_columns,
    a.total_amount AS first_total, b.total_amount AS last_total, b.source_file AS last_file
FROM trips a JOIN latest b USING (vendorid, pickup_time, dropoff_time)
WHERE changed_columns <> ''
