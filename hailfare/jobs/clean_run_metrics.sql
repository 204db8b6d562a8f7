SELECT source_file,
    count(*) AS rows_read,
    count(*) FILTER (passenger_count IS NULL OR passenger_count <= 0) AS dropped_passengers,
    count(*) FILTER (passenger_count > 0 AND NOT is_clean) AS dropped_distance,
    count(*) FILTER (is_clean) AS rows_written,
    count(*) FILTER (is_clean AND date_diff('month', file_month, pickup_date) < 0) AS before_month,
    count(*) FILTER (is_clean AND date_diff('month', file_month, pickup_date) > 0) AS after_month
FROM records GROUP BY source_file
