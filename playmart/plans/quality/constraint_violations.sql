WITH cells AS (
    SELECT 'songplays' AS table_name,
           unnest(['level', 'song_id', 'artist_id', 'location', 'user_agent']) AS column_name,
           unnest([level, song_id, artist_id, location, user_agent]) AS value
    FROM songplay_rows
    UNION ALL
    SELECT 'users', unnest(['first_name', 'last_name', 'gender', 'level']),
           unnest([first_name, last_name, gender, level])
    FROM user_rows
    UNION ALL
    SELECT 'songs', unnest(['song_id', 'title', 'artist_id', 'year', 'duration']),
           unnest([song_id, title, artist_id, year::VARCHAR, duration::DOUBLE::VARCHAR])
    FROM song_rows
    UNION ALL
    SELECT 'artists', unnest(['artist_id', 'name', 'location', 'latitude', 'longitude']),
           unnest([artist_id, name, location, latitude::VARCHAR, longitude::VARCHAR])
    FROM artist_rows
    UNION ALL
    SELECT DISTINCT 'times', 'start_time', start_time::VARCHAR FROM star_songplays
), judged AS (
    SELECT *, CASE
        WHEN value IS NULL AND (table_name IN ('songs', 'times') OR table_name || '.' || column_name IN
            ('users.first_name', 'users.last_name', 'artists.artist_id', 'artists.name')) THEN 'not_null'
        WHEN strlen(value) > if(column_name = 'gender', 1, 256) THEN 'too_long'
        WHEN column_name IN ('duration', 'latitude', 'longitude')
             AND abs(try_cast(value AS DOUBLE)) >= 1e18 THEN 'out_of_range'
    END AS rule
    FROM cells
)
SELECT table_name, column_name, rule, count(*) AS violating_rows,
       (max(strlen(value)) FILTER (rule = 'too_long'))::INTEGER AS max_bytes
FROM judged
WHERE rule IS NOT NULL
GROUP BY table_name, column_name, rule
