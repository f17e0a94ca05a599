WITH cells AS (
    SELECT column_name, value,
        CASE WHEN column_name LIKE 'tpep%' THEN value::TIMESTAMP END AS time,
        CASE WHEN column_name NOT LIKE 'tpep%' AND column_name != 'store_and_fwd_flag' THEN value::DOUBLE END AS number
    FROM (SELECT COLUMNS(* EXCLUDE (file_path, row_index))::VARCHAR FROM trip_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT if(number = 0, '0', value)) AS distinct_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
    min(time) AS min_time, max(time) AS max_time
FROM cells
GROUP BY column_name
