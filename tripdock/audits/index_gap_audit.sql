WITH positions AS (
    SELECT file_path, row_index, count(*) AS copies,
        lag(row_index, 1, -1) OVER (PARTITION BY file_path ORDER BY row_index) AS previous_index,
        row_index - row_number() OVER (PARTITION BY file_path, count(*) ORDER BY row_index) AS run
    FROM trip_history
    GROUP BY file_path, row_index
)
SELECT file_path, min(row_index) AS first_index, max(row_index) AS last_index, copies
FROM positions
WHERE copies > 1
GROUP BY file_path, copies, run
UNION ALL
SELECT file_path, previous_index + 1, row_index - 1, 0 FROM positions WHERE previous_index + 1 < row_index
