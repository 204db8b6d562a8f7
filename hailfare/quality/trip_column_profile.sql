SELECT file_month, column_name, count(*) AS row_count,
    count(*) FILTER (v IS NULL) AS null_count,
    count(*) FILTER (v = 0) AS zero_count,
    count(*) FILTER (v < 0) AS negative_count,
    count(DISTINCT v + 0) AS distinct_count,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM raw_trips UNPIVOT INCLUDE NULLS (
    v FOR column_name IN (passenger_count, trip_distance, fare_amount, tip_amount, total_amount))
GROUP BY 1, 2
