WITH ${tripdock.sources/trip_files}
SELECT line_id, typed.* EXCLUDE (file_path, row_index, tpep_pickup_datetime, tpep_dropoff_datetime)
FROM records JOIN typed USING (file_path, row_index)
