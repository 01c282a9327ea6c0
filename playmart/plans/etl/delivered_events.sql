-- The log records that load, with their place.
SELECT rules, file_path, line_no, delivered_at,
       v[1] AS artist, v[2] AS auth, v[3] AS firstname, v[4] AS gender,
       try_cast(v[5] AS INTEGER) AS iteminsession, v[6] AS lastname,
       try_cast(v[7] AS DOUBLE) AS length, v[8] AS level, v[9] AS location, v[10] AS method,
       v[11] AS page, try_cast(v[12] AS DOUBLE) AS registration,
       try_cast(v[13] AS BIGINT) AS sessionid, v[14] AS song, try_cast(v[15] AS INTEGER) AS status,
       try_cast(v[16] AS BIGINT) AS ts, v[17] AS useragent, try_cast(v[18] AS BIGINT) AS userid
FROM judged_records
WHERE feed = 'events' AND verdict = 'loaded'
