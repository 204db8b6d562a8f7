SELECT CAST(3 - grouping(pickup_month) - grouping(borough) - grouping(payment_label) AS INTEGER)
        AS depth,
    pickup_month, borough, payment_label AS payment_type,
    count(*) AS trip_count, count(*) FILTER (total_amount > 50) AS high_value_trips,
    coalesce(sum(total_amount), 0) AS revenue, coalesce(sum(tip_amount), 0) AS tips
FROM (SELECT *, CAST(date_trunc('month', pickup_time) AS DATE) AS pickup_month FROM cleaned_trips)
LEFT JOIN taxi_zones ON locationid = pulocationid
GROUP BY ROLLUP (pickup_month, borough, payment_label)
