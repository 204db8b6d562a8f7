SELECT vendorid, pickup_time, dropoff_time, trip_duration, distance_bin,
    payment_label AS payment_type, tip_percent
FROM trips
