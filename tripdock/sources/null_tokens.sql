WITH ${tripdock.sources/trip_files}
SELECT line_id,
    any_value(as_text) FILTER (column_name = 'VendorID') AS vendorid,
    any_value(as_text) FILTER (column_name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
    any_value(as_text) FILTER (column_name = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
    any_value(as_text) FILTER (column_name = 'passenger_count') AS passenger_count,
    any_value(as_text) FILTER (column_name = 'trip_distance') AS trip_distance,
    any_value(as_text) FILTER (column_name = 'RatecodeID') AS ratecodeid,
    any_value(as_text) FILTER (column_name = 'store_and_fwd_flag') AS store_and_fwd_flag,
    any_value(as_text) FILTER (column_name = 'PULocationID') AS pulocationid,
    any_value(as_text) FILTER (column_name = 'DOLocationID') AS dolocationid,
    any_value(as_text) FILTER (column_name = 'payment_type') AS payment_type,
    any_value(as_text) FILTER (column_name = 'fare_amount') AS fare_amount,
    any_value(as_text) FILTER (column_name = 'extra') AS extra,
    any_value(as_text) FILTER (column_name = 'mta_tax') AS mta_tax,
    any_value(as_text) FILTER (column_name = 'tip_amount') AS tip_amount,
    any_value(as_text) FILTER (column_name = 'tolls_amount') AS tolls_amount,
    any_value(as_text) FILTER (column_name = 'improvement_surcharge') AS improvement_surcharge,
    any_value(as_text) FILTER (column_name = 'total_amount') AS total_amount,
    any_value(as_text) FILTER (column_name = 'congestion_surcharge') AS congestion_surcharge
FROM records LEFT JOIN cells USING (file_path, row_index)
GROUP BY line_id
