SELECT *, count(*) OVER zone / ceil(count(*) OVER zone / 100) AS weight
FROM (SELECT DISTINCT * FROM trip_history)
WINDOW zone AS (PARTITION BY pulocationid)
QUALIFY row_number() OVER (zone ORDER BY sha256(file_path || ':' || row_index)) <= ceil(count(*) OVER zone / 100)
