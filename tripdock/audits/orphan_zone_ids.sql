WITH ends AS (
    SELECT 'pickup' AS side, pulocationid AS locationid, * FROM trip_history
    UNION ALL SELECT 'dropoff', dolocationid, * FROM trip_history
)
SELECT side, locationid, count(*) AS trips, count(DISTINCT file_path) AS files,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM ends ANTI JOIN zone_lookup USING (locationid)
WHERE locationid IS NOT NULL
GROUP BY ALL
