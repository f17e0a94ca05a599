WITH ${tripdock.sources/trip_files}
SELECT * FROM invalid_cells
