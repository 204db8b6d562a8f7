SELECT payment_label AS payment_type, count(*) AS trip_count,
    count(*) FILTER (tip_percent = 0) / count(*) AS no_tip_share,
    quantile_cont(tip_percent, 0.25) AS q1_tip_percent,
    quantile_cont(tip_percent, 0.5) AS median_tip_percent,
    quantile_cont(tip_percent, 0.75) AS q3_tip_percent
FROM trips WHERE tip_percent IS NOT NULL GROUP BY 1
