SELECT * FROM songs_per_artist ORDER BY num_songplays DESC, artist_id, artist_name LIMIT 10
