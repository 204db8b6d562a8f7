WITH days AS (SELECT pulocationid, pickup_date AS day, count(*) AS n FROM trips GROUP BY 1, 2)
SELECT pulocationid, today.day AS pickup_date, today.n AS trip_count,
    sum(past.n) FILTER (past.day > today.day - 7) / 7 AS avg_7_days,
    today.n / sum(past.n) FILTER (past.day = today.day - 7) - 1 AS week_change,
    CAST(sum(past.n) FILTER (past.day >= date_trunc('month', today.day)) AS BIGINT) AS month_to_date
FROM days today JOIN days past USING (pulocationid)
WHERE past.day <= today.day
GROUP BY 1, 2, 3
