WITH offered AS (
    SELECT 'songplays' AS table_name, fits, (row_number() OVER ())::VARCHAR AS key,
           [level, song_id, artist_id, location, user_agent] AS texts,
           [epoch(start_time), user_id, session_id]::DOUBLE[] AS numbers
    FROM songplay_rows
    UNION ALL SELECT 'users', fits, user_id, [user_id, first_name, last_name, gender, level], [] FROM user_rows
    UNION ALL SELECT 'songs', fits, song_id, [song_id, title, artist_id], [year, duration] FROM song_rows
    UNION ALL SELECT 'artists', fits, artist_id, [artist_id, name, location], [latitude, longitude] FROM artist_rows
    UNION ALL SELECT DISTINCT 'times', start_time IS NOT NULL, start_time::VARCHAR, [], [] FROM star_songplays
)
SELECT table_name,
       count(*) FILTER (fits) AS row_count,
       count(DISTINCT key) FILTER (fits) AS distinct_keys,
       coalesce(sum(len(texts) - list_count(texts) + len(numbers) - list_count(numbers))
                FILTER (fits), 0)::BIGINT AS null_cells,
       coalesce(sum(strlen(array_to_string(texts, ''))) FILTER (fits), 0)::BIGINT AS text_bytes,
       count(*) FILTER (NOT fits) AS rejected_rows
FROM (SELECT unnest(['songplays', 'users', 'songs', 'artists', 'times']) AS table_name)
LEFT JOIN offered USING (table_name)
GROUP BY table_name
