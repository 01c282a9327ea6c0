-- Without the generated id.
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       'original' AS match_state
FROM songplay_rows
WHERE fits AND matched
UNION ALL
SELECT start_time, user_id, level, n.song_id, n.artist_id, session_id, location, user_agent,
       if(n.file_path IS NULL, 'unmatched', 'repaired')
FROM songplay_rows f
LEFT JOIN delivered_songs n ON f.artist = rtrim(artist_name, ' ') AND f.song = rtrim(title, ' ')
WHERE fits AND NOT matched AND greatest(0, strlen(n.song_id), strlen(n.artist_id)) <= 256
