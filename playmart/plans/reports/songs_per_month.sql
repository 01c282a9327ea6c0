SELECT month, year, count(DISTINCT song_id) AS num_songplays
FROM star_times LEFT JOIN star_songplays USING (start_time)
GROUP BY ALL
