SELECT date_trunc('hour', fetched_at) AS fetch_hour, count(*) AS file_count,
    count(reason) AS faulty_count, count(*) FILTER (reason IS NULL AND is_late) AS late_count,
    min(date_diff('second', observed_at, fetched_at)) FILTER (reason IS NULL) AS min_delay_seconds
FROM checked_files GROUP BY 1
