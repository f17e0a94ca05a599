WITH ranked AS (
    SELECT file_path, row_index, total_amount,
        (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(total_amount)) AS deal,
        row_number() OVER (PARTITION BY deal, total_amount ORDER BY file_path, row_index) AS place
    FROM (SELECT DISTINCT * FROM trip_history)
)
SELECT refund.file_path, refund.row_index, refund.total_amount,
    charge.file_path AS charge_path, charge.row_index AS charge_index
FROM (FROM ranked WHERE total_amount < 0) AS refund
LEFT JOIN (FROM ranked WHERE total_amount > 0) AS charge
    ON refund.deal IS NOT DISTINCT FROM charge.deal AND refund.place = charge.place
