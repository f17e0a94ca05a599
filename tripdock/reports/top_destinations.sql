SELECT pulocationid, row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid) AS place,
    dolocationid, zone_name AS dropoff_zone, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS trip_share
FROM trip_history LEFT JOIN zone_lookup ON locationid = dolocationid
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid, zone_name
QUALIFY place <= 3
