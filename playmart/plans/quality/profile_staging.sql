-- The outer joins give an empty table one row of nulls, so that its columns are still listed.
WITH events AS (
    SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR}
    FROM (SELECT e.* FROM (SELECT 1) LEFT JOIN staged_events e ON true)
), songs AS (
    SELECT {type: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR}
    FROM (SELECT s.* FROM (SELECT 1) LEFT JOIN staged_songs s ON true)
), cells AS (
    SELECT 'staged_events' AS table_name, (SELECT count(*) FROM staged_events) AS row_count, *
    FROM (UNPIVOT events ON COLUMNS(*))
    UNION ALL
    SELECT 'staged_songs', (SELECT count(*) FROM staged_songs), * FROM (UNPIVOT songs ON COLUMNS(*))
), typed AS (
    SELECT table_name, name AS column_name, row_count, value.type = 'VARCHAR' AS is_text,
           if(NOT is_text AND value.text = '-0.0', '0.0', value.text) AS text,
           CASE WHEN value.type = 'FLOAT' THEN try_cast(value.text AS FLOAT)::DOUBLE
                WHEN NOT is_text THEN try_cast(value.text AS DOUBLE) END AS number
    FROM cells
)
SELECT table_name, column_name, row_count, row_count - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       if(is_text, count(*) FILTER (trim(text, ' ') = ''), NULL) AS empty_count,
       if(is_text, max(strlen(text)), NULL)::INTEGER AS max_bytes,
       min(number) FILTER (NOT isnan(number)) + 0 AS min_value,
       max(number) FILTER (NOT isnan(number)) + 0 AS max_value
FROM typed
GROUP BY table_name, column_name, row_count, is_text
