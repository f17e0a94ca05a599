-- An aggregate over `cells`: the first type that fits all values.
CASE WHEN count(as_text) = 0 THEN 'string'
    WHEN count(as_text) = count(as_bigint) FILTER (field NOT LIKE '%.%') THEN 'bigint'
    WHEN count(as_text) = count(as_double) THEN 'double'
    WHEN count(as_text) = count(as_boolean) THEN 'boolean'
    ELSE 'string' END
