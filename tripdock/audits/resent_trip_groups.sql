WITH RECURSIVE trips AS (
    SELECT file_path, row_index, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        row_number() OVER (ORDER BY file_path, row_index) AS id,
        dense_rank() OVER (ORDER BY vendorid, pulocationid, dolocationid, trip_distance, total_amount) AS kind
    FROM (SELECT DISTINCT * FROM trip_history)
),
links AS (
    SELECT a.id, b.id AS other
    FROM trips AS a JOIN trips AS b USING (kind)
    WHERE a.id != b.id
        AND abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 5000000
        AND abs(epoch_us(a.dropoff) - epoch_us(b.dropoff)) <= 5000000
),
chains AS (
    FROM links
    UNION
    SELECT chains.id, links.other FROM chains JOIN links ON chains.other = links.id
)
SELECT trips.file_path, trips.row_index, head.file_path AS first_path, head.row_index AS first_index, group_size
FROM (SELECT id, min(other) AS head_id, count(*) AS group_size FROM chains GROUP BY id)
JOIN trips USING (id)
JOIN trips AS head ON head.id = head_id
