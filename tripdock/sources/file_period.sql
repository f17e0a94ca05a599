-- The period of `file_path`; null for a stray.
nullif(regexp_extract(file_path, '^[^/]+/yellow_tripdata_(\d{4}-(0[1-9]|1[0-2]))\.csv\.gz$', 1), '')
