WITH spans AS (
    SELECT DISTINCT file_path, row_index, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM trip_history
    WHERE dropoff > pickup
),
counts AS (
    SELECT instant, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way
    FROM (SELECT pickup AS instant, 1 AS change FROM spans UNION ALL SELECT dropoff, -1 FROM spans)
    QUALIFY change = 1
)
SELECT instant::DATE AS pickup_date, under_way AS peak_trips, instant AS peak_at
FROM counts
QUALIFY row_number() OVER (PARTITION BY pickup_date ORDER BY under_way DESC, instant) = 1
