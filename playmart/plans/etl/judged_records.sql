-- Each record with its values in column order, and its first fault if it has one.
WITH cells AS (
    SELECT *,
           json_type(object, read_at) AS kind,
           json_extract_string(object, read_at) AS value
    FROM raw_records JOIN feed_columns USING (feed)
), faults AS (
    SELECT *, CASE
        WHEN kind IN ('ARRAY', 'OBJECT') THEN 'nested_value'
        WHEN type = 'text' THEN if(strlen(value) > width, 'too_long', NULL)
        WHEN value IS NULL OR trim(value, ' ') = '' THEN NULL
        WHEN NOT regexp_full_match(trim(value, ' '), if(
            type IN ('int', 'bigint'), '[+-]?\d+', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
        )) THEN 'bad_number'
        WHEN type = 'int' AND try_cast(value AS INTEGER) IS NULL THEN 'bad_number'
        WHEN type = 'bigint' AND try_cast(value AS BIGINT) IS NULL THEN 'bad_number'
        WHEN type = 'float' AND isfinite(try_cast(value AS FLOAT)) IS NOT TRUE THEN 'bad_number'
        WHEN type = 'double' AND isfinite(try_cast(value AS DOUBLE)) IS NOT TRUE THEN 'bad_number'
    END AS fault
    FROM cells
), records AS (
    SELECT rules, feed, file_path, line_no, delivered_at, content, is_blank,
           if(object IS NULL, 'not_one_object', arg_min(fault, ordinal)) AS reason,
           arg_min(lower(json_key), ordinal) FILTER (fault IS NOT NULL) AS column_name,
           list(value ORDER BY ordinal) AS v
    FROM faults
    GROUP BY rules, feed, file_path, line_no, delivered_at, content, is_blank, object
)
SELECT *, CASE WHEN is_blank THEN 'blank' WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS verdict
FROM records
