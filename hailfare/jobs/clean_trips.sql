SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    fare_amount, tip_amount, total_amount, pickup_date
FROM records WHERE is_clean
