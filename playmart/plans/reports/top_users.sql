SELECT * FROM songs_per_user ORDER BY num_songplays DESC, user_id, first_name, last_name LIMIT 10
