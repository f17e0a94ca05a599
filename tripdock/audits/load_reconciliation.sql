WITH ${tripdock.sources/trip_files},
sides AS (
    SELECT file_path, 'file' AS side FROM files
    UNION ALL SELECT file_path, 'source' FROM good_trips
    UNION ALL SELECT file_path, 'stored' FROM trip_history
    UNION ALL SELECT file_path, 'matched' FROM (FROM good_trips INTERSECT FROM trip_history)
)
SELECT file_path, count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'stored') AS stored_rows,
    source_rows - count(*) FILTER (side = 'matched') AS not_stored,
    stored_rows - count(*) FILTER (side = 'matched') AS surplus,
    CASE WHEN stored_rows = 0 THEN 'not_loaded' WHEN NOT bool_or(side = 'file') THEN 'no_source'
        WHEN not_stored = 0 AND surplus = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM sides
GROUP BY file_path
