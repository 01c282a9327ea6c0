SELECT u.user_id, first_name, last_name, count(DISTINCT song_id) AS num_songplays
FROM star_users u LEFT JOIN star_songplays f ON u.user_id = f.user_id::VARCHAR
GROUP BY ALL
