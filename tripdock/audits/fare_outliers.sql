WITH fares AS (
    SELECT DISTINCT file_path, row_index, pulocationid, dolocationid, fare_amount FROM trip_history WHERE fare_amount > 0
),
quartiles AS (
    SELECT pulocationid, dolocationid,
        list(fare_amount ORDER BY fare_amount)[(count(*) + 3) // 4] AS q1,
        list(fare_amount ORDER BY fare_amount)[(3 * count(*) + 3) // 4] AS q3
    FROM fares
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 4
)
SELECT *
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE fare_amount > q3 + 3 * (q3 - q1) OR fare_amount < q1 - 3 * (q3 - q1)
