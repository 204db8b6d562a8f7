SELECT pickup_hour, count(*) AS trip_count,
    count(*) FILTER (total_amount > 50) AS high_value_trips, avg(total_amount) AS avg_total_amount,
    CAST(row_number() OVER (ORDER BY high_value_trips DESC, pickup_hour) AS INTEGER) AS value_rank
FROM cleaned_trips GROUP BY 1
