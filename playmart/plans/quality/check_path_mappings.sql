SELECT file_path, ordinal, true AS usable, lower(json_key) AS column_name, json_path,
       (SELECT count(json_extract_string(object, m.read_at))
        FROM raw_records r WHERE r.feed = 'events') AS found
FROM mapping_paths m JOIN feed_columns USING (ordinal)
WHERE feed = 'events'
UNION ALL
SELECT file_path, 0, false, NULL, NULL, NULL FROM log_jsonpaths ANTI JOIN mapping_paths USING (file_path)
