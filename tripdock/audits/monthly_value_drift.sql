WITH codes AS (
    SELECT ${tripdock.sources/file_period} AS period,
        COLUMNS('vendorid|passenger_count|ratecodeid|store_and_fwd_flag|locationid|payment_type')::VARCHAR
    FROM trip_history
    WHERE period IS NOT NULL
),
shares AS (
    SELECT period, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY period, column_name) AS share
    FROM codes UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (period))))
    GROUP BY period, column_name, value
),
steps AS (
    SELECT period AS later, lag(period) OVER (ORDER BY period) AS earlier FROM codes GROUP BY period
),
compared AS (
    SELECT later, earlier, column_name, value,
        sum(if(period = later, share, 0)) AS new_share, sum(if(period = earlier, share, 0)) AS old_share
    FROM steps JOIN shares ON period IN (earlier, later)
    WHERE earlier IS NOT NULL
    GROUP BY ALL
)
SELECT later AS period, column_name, earlier AS previous_period, sum(abs(new_share - old_share)) / 2 AS distance,
    count(*) FILTER (old_share = 0) AS new_values, count(*) FILTER (new_share = 0) AS lost_values
FROM compared
GROUP BY ALL
