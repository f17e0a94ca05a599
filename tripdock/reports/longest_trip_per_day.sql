SELECT tpep_pickup_datetime::DATE AS pickup_date,
    file_path, row_index, trip_distance, pulocationid, dolocationid, total_amount
FROM trip_history
WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY trip_distance DESC, file_path, row_index) = 1
