-- The rows that events with a `batch_no` give four tables. Dimension rows with one `same` are one.
SELECT table_name, batch_no, same, key,
       len(texts) - list_count(texts) + len(numbers) - list_count(numbers) AS nulls,
       coalesce(strlen(array_to_string(texts, '')), 0) AS bytes
FROM (
    SELECT 'staging_events' AS table_name, batch_no, [(row_number() OVER ())::VARCHAR] AS same,
           sessionid::VARCHAR AS key,
           [artist, auth, firstname, gender, lastname, level, location, method, page, song, useragent] AS texts,
           [iteminsession, length, registration, sessionid, status, ts, userid]::DOUBLE[] AS numbers
    FROM staged_events
    UNION ALL
    SELECT 'songplays', event.batch_no, [(row_number() OVER ())::VARCHAR], (row_number() OVER ())::VARCHAR,
           [level, song_id, artist_id, location, user_agent], [epoch(start_time), user_id, session_id]
    FROM songplay_rows WHERE fits
    UNION ALL
    SELECT 'users', batch_no, [userid::VARCHAR, firstname, lastname, gender, level] AS person,
           userid::VARCHAR, person, []
    FROM staged_events
    WHERE userid IS NOT NULL AND strlen(firstname) <= 256 AND strlen(lastname) <= 256
      AND coalesce(strlen(gender), 0) <= 1 AND coalesce(strlen(level), 0) <= 256
    UNION ALL
    SELECT 'times', event.batch_no, [start_time::VARCHAR], start_time::VARCHAR, [], []
    FROM songplay_rows WHERE fits AND start_time IS NOT NULL
)
