SELECT year(tpep_pickup_datetime) AS year, month(tpep_pickup_datetime) AS month, day(tpep_pickup_datetime) AS day,
    count(*) AS num_rides
FROM (SELECT DISTINCT * FROM trip_history)
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
