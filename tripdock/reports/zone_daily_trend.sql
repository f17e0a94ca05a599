WITH days AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips FROM trip_history GROUP BY ALL
)
SELECT days.pulocationid, days.pickup_date, days.trips,
    sum(if(days.pickup_date - earlier.pickup_date < 7, earlier.trips, 0)) / 7 AS mean_7_days,
    days.trips - sum(if(days.pickup_date - earlier.pickup_date = 7, earlier.trips, 0))::BIGINT AS week_change,
    sum(earlier.trips)::BIGINT AS running_trips
FROM days JOIN days AS earlier ON earlier.pulocationid = days.pulocationid AND earlier.pickup_date <= days.pickup_date
GROUP BY days.pulocationid, days.pickup_date, days.trips
