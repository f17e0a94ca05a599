WITH ${tripdock.sources/trip_files}
SELECT *
FROM (SELECT file_path, row_index, fault IS NULL AS is_good FROM checked WHERE row_index < 5)
LEFT JOIN good_trips USING (file_path, row_index)
