WITH ${tripdock.sources/trip_files},
pairs AS (
    SELECT *, lag(file_path) OVER fleet AS previous_path, lag(header_names) OVER fleet AS old_names
    FROM files
    WHERE period IS NOT NULL
    WINDOW fleet AS (PARTITION BY split_part(file_path, '/', 1) ORDER BY period)
),
positions AS (
    SELECT DISTINCT file_path, column_name, previous_path,
        list_position(old_names, column_name)::BIGINT - 1 AS old_position,
        list_position(header_names, column_name)::BIGINT - 1 AS new_position
    FROM (SELECT *, unnest(list_concat(old_names, header_names)) AS column_name FROM pairs)
    WHERE previous_path IS NOT NULL
)
SELECT file_path, column_name, previous_path,
    CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END AS change_kind,
    old_position, new_position
FROM positions
WHERE old_position IS DISTINCT FROM new_position
