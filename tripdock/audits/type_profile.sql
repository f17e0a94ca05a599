WITH ${tripdock.sources/trip_files}
SELECT file_path, column_name, ordinal, count(row_index) - count(as_text) AS null_count,
    count(as_text) AS value_count, declared_type, ${tripdock.sources/inferred_type} AS inferred_type
FROM header_columns LEFT JOIN cells USING (file_path, column_name) LEFT JOIN declared USING (column_name)
GROUP BY file_path, column_name, ordinal, declared_type
