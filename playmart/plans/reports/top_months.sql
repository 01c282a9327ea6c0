SELECT * FROM songs_per_month ORDER BY num_songplays DESC, month, year LIMIT 5
