-- All seven tables after one run on the waiting feeds.
-- with staged_events = loaded_events
-- with staged_songs = loaded_songs
WITH staged AS (
    SELECT 'events' AS feed, sessionid::VARCHAR AS key,
           [artist, auth, firstname, gender, lastname, level, location, method, page, song, useragent] AS texts,
           [iteminsession, length, registration, sessionid, status, ts, userid]::DOUBLE[] AS numbers
    FROM loaded_events
    UNION ALL
    SELECT 'songs', song_id, [artist_id, artist_location, artist_name, song_id, title],
           [num_songs, artist_latitude, artist_longitude, duration, year]
    FROM loaded_songs
)
SELECT 'staging_' || feed AS table_name,
       count(texts) AS row_count,
       count(DISTINCT key) AS distinct_keys,
       coalesce(sum(len(texts) - list_count(texts) + len(numbers) - list_count(numbers)), 0)::BIGINT AS null_cells,
       coalesce(sum(strlen(array_to_string(texts, ''))), 0)::BIGINT AS text_bytes,
       (SELECT count(*) FROM judged_records j WHERE j.feed = f.feed AND verdict = 'rejected') AS rejected_rows
FROM (SELECT unnest(['events', 'songs']) AS feed) f LEFT JOIN staged USING (feed)
GROUP BY feed
UNION ALL
SELECT * FROM star_measures
