-- The records of both feeds; `object` is null unless the text is one JSON object.
SELECT *,
       trim(content, ' ' || chr(9) || chr(10) || chr(13)) = '' AS is_blank,
       CASE WHEN json_valid(content) THEN if(json_type(content) = 'OBJECT', content, NULL) END AS object
FROM (
    SELECT 'events' AS feed, file_path, line_no, delivered_at, content FROM log_lines
    UNION ALL
    SELECT 'songs', file_path, 1, delivered_at, content FROM song_files
)
