WITH rules AS (
    SELECT file_path, row_index,
        tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS missing_time,
        tpep_dropoff_datetime <= tpep_pickup_datetime AS not_forward,
        trip_distance <= 0 AS no_distance,
        passenger_count <= 0 AS no_passengers,
        total_amount < 0 AS negative_total,
        abs(total_amount - list_sum([
            0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge
        ])) > 0.005 AS total_mismatch
    FROM trip_history
)
SELECT DISTINCT file_path, row_index, rule_name
FROM rules UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (file_path, row_index))))
WHERE is_broken
