-- with feed_columns = mapped_columns
WITH outcomes AS (
    SELECT rules, verdict,
           CASE WHEN j.delivered_at < '2019-01-17' THEN 'first_load'
                WHEN j.delivered_at < '2019-01-27' THEN 'delivery' ELSE 'stream' END AS way,
           [artist, auth, firstname, gender, lastname, level, location, method, page, song, useragent] AS texts,
           [iteminsession, length, registration, sessionid, status, ts, userid]::DOUBLE[] AS numbers
    FROM judged_records j LEFT JOIN delivered_events USING (rules, file_path, line_no)
)
SELECT file_path, route, file_path IN (SELECT rules FROM mapped_columns) AS usable,
       count(*) FILTER (verdict = 'loaded') AS loaded,
       count(*) FILTER (verdict = 'rejected') AS rejected,
       coalesce(sum(18 - list_count(texts) - list_count(numbers)) FILTER (verdict = 'loaded'), 0)::BIGINT
           AS null_cells,
       coalesce(sum(strlen(array_to_string(texts, ''))), 0)::BIGINT AS text_bytes
FROM log_jsonpaths
CROSS JOIN (VALUES ('first_load'), ('delivery'), ('stream')) r(route)
LEFT JOIN outcomes ON rules = file_path AND way = route
GROUP BY file_path, route
