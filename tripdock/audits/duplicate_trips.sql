SELECT file_path, row_index, first(file_path) OVER copies AS first_path, first(row_index) OVER copies AS first_index,
    count(*) OVER copies AS group_size
FROM (SELECT DISTINCT * FROM trip_history)
WINDOW copies AS (
    PARTITION BY
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
        store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
    ORDER BY file_path, row_index
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER copies > 1
