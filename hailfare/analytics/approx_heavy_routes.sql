SELECT pulocationid, dolocationid, count(*) AS estimated_rows,
    CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM raw_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_rows >= 0.0015 * total_rows
