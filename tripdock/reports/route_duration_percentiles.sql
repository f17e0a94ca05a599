WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trips, list(seconds ORDER BY seconds) AS durations
    FROM (
        SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) // 1000000 AS seconds
        FROM trip_history
    )
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds >= 1
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, trips, durations[(50 * trips + 99) // 100] AS p50_seconds,
    durations[(90 * trips + 99) // 100] AS p90_seconds, durations[(99 * trips + 99) // 100] AS p99_seconds
FROM routes
