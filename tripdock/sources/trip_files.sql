-- Common table expressions that read trip_lines as trip files.
lines AS (FROM trip_lines),
${tripdock.sources/csv_cells},
declared (column_name, declared_type) AS (
    VALUES
        ('VendorID', 'bigint'), ('tpep_pickup_datetime', 'timestamp_ntz'),
        ('tpep_dropoff_datetime', 'timestamp_ntz'), ('passenger_count', 'bigint'), ('trip_distance', 'double'),
        ('RatecodeID', 'bigint'), ('store_and_fwd_flag', 'string'), ('PULocationID', 'bigint'),
        ('DOLocationID', 'bigint'), ('payment_type', 'bigint'), ('fare_amount', 'double'), ('extra', 'double'),
        ('mta_tax', 'double'), ('tip_amount', 'double'), ('tolls_amount', 'double'),
        ('improvement_surcharge', 'double'), ('total_amount', 'double'), ('congestion_surcharge', 'double')
),
invalid_cells AS (
    SELECT file_path, row_index, column_name, declared_type, field AS raw_value
    FROM cells JOIN declared USING (column_name)
    WHERE as_text IS NOT NULL AND CASE declared_type
        WHEN 'bigint' THEN as_bigint IS NULL
        WHEN 'double' THEN as_double IS NULL
        WHEN 'timestamp_ntz' THEN as_time IS NULL END
),
checked AS (
    SELECT records.*, CASE WHEN is_broken THEN 'broken' WHEN is_invalid THEN 'invalid_value' END AS fault
    FROM records
    LEFT JOIN (SELECT DISTINCT file_path, row_index, true AS is_invalid FROM invalid_cells) USING (file_path, row_index)
),
typed AS (
    SELECT file_path, row_index,
        any_value(as_bigint) FILTER (column_name = 'VendorID') AS vendorid,
        any_value(as_time) FILTER (column_name = 'tpep_pickup_datetime') AS tpep_pickup_datetime,
        any_value(as_time) FILTER (column_name = 'tpep_dropoff_datetime') AS tpep_dropoff_datetime,
        any_value(as_bigint) FILTER (column_name = 'passenger_count') AS passenger_count,
        any_value(as_double) FILTER (column_name = 'trip_distance') AS trip_distance,
        any_value(as_bigint) FILTER (column_name = 'RatecodeID') AS ratecodeid,
        any_value(as_text) FILTER (column_name = 'store_and_fwd_flag') AS store_and_fwd_flag,
        any_value(as_bigint) FILTER (column_name = 'PULocationID') AS pulocationid,
        any_value(as_bigint) FILTER (column_name = 'DOLocationID') AS dolocationid,
        any_value(as_bigint) FILTER (column_name = 'payment_type') AS payment_type,
        any_value(as_double) FILTER (column_name = 'fare_amount') AS fare_amount,
        any_value(as_double) FILTER (column_name = 'extra') AS extra,
        any_value(as_double) FILTER (column_name = 'mta_tax') AS mta_tax,
        any_value(as_double) FILTER (column_name = 'tip_amount') AS tip_amount,
        any_value(as_double) FILTER (column_name = 'tolls_amount') AS tolls_amount,
        any_value(as_double) FILTER (column_name = 'improvement_surcharge') AS improvement_surcharge,
        any_value(as_double) FILTER (column_name = 'total_amount') AS total_amount,
        any_value(as_double) FILTER (column_name = 'congestion_surcharge') AS congestion_surcharge
    FROM records LEFT JOIN cells USING (file_path, row_index)
    GROUP BY ALL
),
files AS (
    SELECT file_path, coalesce(names, []) AS header_names, ${tripdock.sources/file_period} AS period,
        CASE WHEN names IS NULL THEN 'no_header'
            WHEN NOT list_has_all(names, ['tpep_pickup_datetime', 'tpep_dropoff_datetime']) THEN 'bad_header'
            WHEN file_path IN (SELECT file_path FROM checked WHERE fault IS NOT NULL) THEN 'bad_records'
            ELSE 'sound' END AS verdict
    FROM (SELECT DISTINCT file_path FROM lines) LEFT JOIN headers USING (file_path)
),
good_trips AS (
    FROM typed SEMI JOIN (FROM checked WHERE fault IS NULL) USING (file_path, row_index)
),
sound_files AS (
    SELECT file_path, period FROM files WHERE verdict = 'sound' AND period IS NOT NULL
),
sound_trips AS (
    SELECT typed.*, period FROM typed JOIN sound_files USING (file_path)
)
