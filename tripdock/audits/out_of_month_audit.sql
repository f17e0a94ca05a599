WITH dated AS (
    SELECT file_path, tpep_pickup_datetime AS pickup, ${tripdock.sources/file_period} AS period,
        (period || '-01')::TIMESTAMP AS opens, opens + INTERVAL 1 MONTH AS closes
    FROM trip_history
)
SELECT file_path, period, count(*) AS row_count,
    count(*) FILTER (pickup < opens) AS before_month,
    count(*) FILTER (pickup >= opens AND pickup < closes) AS in_month,
    count(*) FILTER (pickup >= closes) AS after_month,
    count(*) FILTER (pickup IS NULL) AS no_pickup,
    min(pickup) AS earliest_pickup, max(pickup) AS latest_pickup
FROM dated
WHERE period IS NOT NULL
GROUP BY ALL
