SELECT fact.pickup_date, count(*) AS fact_trips, count(clean.file_row) AS clean_trips,
    count(*) - count(clean.file_row) AS fact_only,
    coalesce(sum(fact.total_amount) FILTER (clean.file_row IS NULL), 0) AS fact_only_amount,
    count(*) FILTER (clean.source_file <> fact.source_file OR clean.file_row <> fact.file_row)
        AS other_record
FROM trips fact LEFT JOIN cleaned_trips clean USING (vendorid, pickup_time, dropoff_time)
GROUP BY 1
