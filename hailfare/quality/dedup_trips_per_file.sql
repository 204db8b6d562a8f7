SELECT source_file, vendorid, pickup_time, dropoff_time, file_row,
    TRY_CAST(trunc(coalesce(passenger_count, 0)) AS INTEGER) AS passenger_count, total_amount,
    count(*) OVER in_file AS copies,
    source_file > min(source_file) OVER (PARTITION BY vendorid, pickup_time, dropoff_time)
        AS in_earlier_file
FROM records
WINDOW in_file AS (PARTITION BY source_file, vendorid, pickup_time, dropoff_time)
QUALIFY row_number() OVER (in_file ORDER BY file_row) = 1
