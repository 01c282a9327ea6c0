SELECT artist_id, name AS artist_name, count(DISTINCT song_id) AS num_songplays
FROM star_artists LEFT JOIN star_songplays USING (artist_id)
GROUP BY ALL
