SELECT line_id, file_path, row_index FROM (${tripdock.sources/chunked_scan})
