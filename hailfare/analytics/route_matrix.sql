SELECT pulocationid, dolocationid, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS origin_share,
    median(trip_duration) AS median_duration, sum(total_amount) AS revenue
FROM cleaned_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
