WITH numbered AS (
    SELECT *, abs(total_amount) AS amount, row_number() OVER (
        PARTITION BY vendorid, pickup_time, dropoff_time, total_amount
        ORDER BY source_file, file_row) AS n
    FROM (
        SELECT DISTINCT source_file, file_row, vendorid, pickup_time, dropoff_time, total_amount
        FROM records WHERE has_key
    )
)
SELECT refund.source_file, refund.file_row, vendorid, pickup_time, amount,
    charge.source_file AS charge_file, charge.file_row AS charge_row
FROM (SELECT * FROM numbered WHERE total_amount < 0) refund
LEFT JOIN (SELECT * FROM numbered WHERE total_amount > 0) charge
    USING (vendorid, pickup_time, dropoff_time, amount, n)
