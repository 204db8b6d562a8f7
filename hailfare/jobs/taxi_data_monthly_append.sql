WITH marked AS (
    SELECT *, is_clean AND has_key AND 1 = row_number() OVER (
        PARTITION BY is_clean, vendorid, pickup_time, dropoff_time
        ORDER BY file_month, source_file, file_row) AS is_inserted
    FROM records
),
loads AS (
    SELECT file_month,
        count(*) FILTER (is_clean) AS offered_rows,
        count(*) FILTER (is_clean AND NOT has_key) AS rejected_rows,
        count(*) FILTER (is_inserted) AS inserted_rows,
        coalesce(sum(total_amount) FILTER (is_inserted), 0) AS amount
    FROM marked GROUP BY file_month
)
SELECT file_month, offered_rows, rejected_rows, inserted_rows,
    offered_rows - rejected_rows - inserted_rows AS skipped_rows,
    CAST(sum(inserted_rows) OVER (ORDER BY file_month) AS BIGINT) AS table_rows,
    sum(amount) OVER (ORDER BY file_month) AS table_total_amount
FROM loads
