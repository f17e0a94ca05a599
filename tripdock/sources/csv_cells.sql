-- Common table expressions that read `lines` (file_path, line_id, line) as CSV files.
unmarked AS (
    SELECT * REPLACE (
        if(line_id = min(line_id) OVER (PARTITION BY file_path) AND line[1] = chr(65279), line[2:], line) AS line
    )
    FROM lines
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_id) - 2 AS row_index,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
            if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] END AS fields
    FROM unmarked
    WHERE NOT regexp_full_match(line, ' *')
),
headers AS (
    SELECT file_path, coalesce(fields, []) AS names FROM numbered WHERE row_index = -1
),
header_columns AS (
    SELECT DISTINCT file_path, column_name, (list_position(names, column_name) - 1)::BIGINT AS ordinal
    FROM (SELECT *, unnest(names) AS column_name FROM headers)
),
records AS (
    SELECT numbered.*, fields IS NULL OR len(fields) > len(names) AS is_broken
    FROM numbered JOIN headers USING (file_path)
    WHERE row_index >= 0
),
cells AS (
    SELECT file_path, row_index, column_name, fields[ordinal + 1] AS field,
        CASE WHEN field NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
            'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN field END AS as_text,
        trim(field, ' ') AS trimmed,
        CASE WHEN regexp_full_match(trimmed, '[+-]?\d+(\.0*)?')
            THEN try_cast(split_part(trimmed, '.', 1) AS BIGINT) END AS as_bigint,
        CASE WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(trimmed AS DOUBLE)) THEN try_cast(trimmed AS DOUBLE) END AS as_double,
        CASE WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND trimmed NOT LIKE '0000%' THEN try_cast(trimmed AS TIMESTAMP) END AS as_time,
        CASE lower(field) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_boolean
    FROM records JOIN header_columns USING (file_path)
    WHERE NOT is_broken
)
