SELECT line_id, file_path, line,
    row_number() OVER (PARTITION BY file_path ORDER BY line_id) - 2 AS row_index,
    row_index // 100000 AS chunk_id
FROM (SELECT *, line_id = min(line_id) OVER (PARTITION BY file_path) AS is_first FROM trip_lines)
WHERE NOT regexp_full_match(line, ' *') AND NOT (is_first AND regexp_full_match(line, '\x{FEFF} *'))
QUALIFY row_index >= 0
