SELECT 100000::BIGINT AS chunk_size, file_path, chunk_id,
    count(*) AS row_count, min(row_index) AS first_index, max(row_index) AS last_index
FROM (${tripdock.sources/chunked_scan})
GROUP BY ALL
