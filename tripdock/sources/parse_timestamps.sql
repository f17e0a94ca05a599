WITH ${tripdock.sources/trip_files}
SELECT line_id, tpep_pickup_datetime, tpep_dropoff_datetime
FROM records JOIN typed USING (file_path, row_index)
