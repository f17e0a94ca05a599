WITH entries AS (
    SELECT entry_path, CASE WHEN is_file THEN coalesce(octet_length(content), 0) END AS bytes FROM dir_entries
)
SELECT folder, count(*) FILTER (NOT contains(entry_path[length(folder) + 2:], '/')) AS direct_entries,
    count(bytes) AS files, coalesce(sum(bytes), 0)::BIGINT AS total_bytes, max(bytes) AS largest_bytes
FROM (SELECT entry_path AS folder FROM dir_entries WHERE NOT is_file)
LEFT JOIN entries ON starts_with(entry_path, folder || '/')
GROUP BY folder
