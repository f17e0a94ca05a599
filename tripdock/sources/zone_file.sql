-- Common table expressions that read zone_lines as the zone file.
lines AS (SELECT 'zones' AS file_path, * FROM zone_lines),
${tripdock.sources/csv_cells},
zone_records AS (
    SELECT row_index,
        any_value(as_bigint) FILTER (column_name = 'LocationID') AS locationid,
        any_value(as_text) FILTER (column_name = 'Borough') AS borough,
        any_value(as_text) FILTER (column_name = 'Zone') AS zone_name,
        any_value(as_text) FILTER (column_name = 'service_zone') AS service_zone
    FROM cells
    GROUP BY row_index
),
latest_zones AS (
    FROM zone_records
    WHERE locationid IS NOT NULL
    QUALIFY row_index = max(row_index) OVER (PARTITION BY locationid)
)
