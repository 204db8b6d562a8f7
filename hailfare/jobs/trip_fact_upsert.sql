SELECT vendorid, pickup_time, dropoff_time, distance_bin, payment_label AS payment_type,
    tip_percent,
    min(file_month) OVER trip AS first_month, max(file_month) OVER trip AS last_month
FROM records WHERE has_key
WINDOW trip AS (PARTITION BY vendorid, pickup_time, dropoff_time)
QUALIFY row_number() OVER (trip ORDER BY file_month DESC, source_file DESC, file_row DESC) = 1
