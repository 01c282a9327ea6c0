-- The catalog files that load, with their place.
SELECT file_path, line_no, delivered_at,
       try_cast(v[1] AS INTEGER) AS num_songs, v[2] AS artist_id,
       try_cast(v[3] AS DOUBLE) AS artist_latitude, try_cast(v[4] AS DOUBLE) AS artist_longitude,
       v[5] AS artist_location, v[6] AS artist_name, v[7] AS song_id, v[8] AS title,
       try_cast(v[9] AS FLOAT) AS duration, try_cast(v[10] AS INTEGER) AS year
FROM judged_records
WHERE feed = 'songs' AND verdict = 'loaded'
