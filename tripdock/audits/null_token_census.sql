WITH ${tripdock.sources/trip_files}
SELECT split_part(file_path, '/', 1) AS fleet, column_name, field AS token,
    count(*) AS fields, count(DISTINCT file_path) AS files
FROM cells JOIN files USING (file_path)
WHERE period IS NOT NULL AND field IS NOT NULL AND as_text IS NULL
GROUP BY ALL
