SELECT rtrim(artist_name, ' ') AS artist, rtrim(title, ' ') AS song, song_id, artist_id, duration
FROM staged_songs
