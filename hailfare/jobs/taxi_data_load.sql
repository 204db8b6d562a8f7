SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
    TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
    trip_distance, fare_amount, tip_amount, total_amount, pickup_date
FROM cleaned_trips
