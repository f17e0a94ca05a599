WITH ${tripdock.sources/trip_files}
SELECT file_path, period, count(row_index) AS records,
    count(*) FILTER (fault = 'broken') AS broken_records,
    count(*) FILTER (fault = 'invalid_value') AS invalid_records,
    min(row_index) FILTER (fault IS NOT NULL) AS first_bad_index,
    (SELECT count(*) FROM declared WHERE NOT list_contains(header_names, column_name)) AS absent_columns,
    verdict
FROM files LEFT JOIN checked USING (file_path)
GROUP BY file_path, period, header_names, verdict
