SELECT ['pair', 'pickup', 'dropoff', 'total'][grouping(pickup_borough, dropoff_borough) + 1] AS grain,
    pickup_borough, dropoff_borough, count(*) AS trips, sum(total_amount) AS revenue
FROM (${tripdock.reports/trips_with_zones})
GROUP BY CUBE (pickup_borough, dropoff_borough)
HAVING count(*) > 0
