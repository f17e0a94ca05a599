SELECT file_path, row_index, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount,
    pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
    dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone
FROM trip_history
LEFT JOIN zone_lookup AS pickup ON pickup.locationid = pulocationid
LEFT JOIN zone_lookup AS dropoff ON dropoff.locationid = dolocationid
