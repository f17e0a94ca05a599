WITH ${tripdock.sources/trip_files}
SELECT file_path, count(row_index) AS row_count, any_value(len(header_names)) AS column_count,
    count(*) FILTER (regexp_full_match(lines.line, ' *')) AS blank_lines,
    count(*) FILTER (len(fields) < len(header_names)) AS short_records
FROM lines JOIN files USING (file_path) LEFT JOIN records USING (file_path, line_id)
GROUP BY file_path
