SELECT f.start_time, f.user_id, f.level, f.song_id, f.artist_id, session_id, first_name, last_name,
       title, s.year AS release_year, a.name AS artist_name, t.year::INTEGER AS play_year,
       t.month::INTEGER AS play_month, t.hour::INTEGER AS hour, t.weekday::INTEGER AS weekday
FROM star_songplays f
LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM star_users ORDER BY first_name, last_name) u
       ON u.user_id = f.user_id::VARCHAR
LEFT JOIN (SELECT DISTINCT ON (song_id) * FROM star_songs ORDER BY title, year) s ON s.song_id = f.song_id
LEFT JOIN (SELECT DISTINCT ON (artist_id) * FROM star_artists ORDER BY name) a ON a.artist_id = f.artist_id
LEFT JOIN star_times t ON t.start_time = f.start_time
