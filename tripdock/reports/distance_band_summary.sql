SELECT CASE WHEN trip_distance <= 1 THEN 'up_to_1' WHEN trip_distance <= 3 THEN '1_to_3'
        WHEN trip_distance <= 7 THEN '3_to_7' WHEN trip_distance <= 10 THEN '7_to_10'
        WHEN trip_distance > 10 THEN 'over_10' ELSE 'unknown' END AS band,
    payment_type, count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
    avg(fare_amount) AS mean_fare, avg(tip_amount) AS mean_tip
FROM trip_history
GROUP BY ALL
