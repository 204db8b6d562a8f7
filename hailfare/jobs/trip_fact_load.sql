SELECT vendorid, pickup_time, dropoff_time, trip_duration, distance_bin,
    payment_label AS payment_type, tip_percent, pickup_hour, pickup_day_of_week,
    CAST(pulocationid AS VARCHAR) AS pickup_zone, CAST(dolocationid AS VARCHAR) AS dropoff_zone
FROM trips
