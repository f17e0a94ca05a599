WITH present AS (
    SELECT split_part(file_path, '/', 1) AS fleet, ${tripdock.sources/file_period} AS period
    FROM (SELECT file_path FROM trip_lines UNION SELECT file_path FROM trip_history)
    WHERE period IS NOT NULL
),
expected AS (
    SELECT fleet, strftime(unnest(generate_series(
        (min(period) || '-01')::DATE, (SELECT max(period) || '-01' FROM present)::DATE, INTERVAL 1 MONTH
    )), '%Y-%m') AS period
    FROM present
    GROUP BY fleet
)
SELECT fleet, period, fleet || '/yellow_tripdata_' || period || '.csv.gz' AS expected_path,
    (SELECT max(period) FROM present WHERE fleet = expected.fleet AND period < expected.period) AS previous_period
FROM expected ANTI JOIN present USING (fleet, period)
