WITH totals AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, pulocationid, zone_name,
        count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips, max(tip_amount) AS largest_tip
    FROM trip_history LEFT JOIN zone_lookup ON locationid = pulocationid
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month) AS trip_share FROM totals
