-- with staged_events = loaded_events
-- with staged_songs = loaded_songs
SELECT 'top_users' AS report,
       (row_number() OVER (ORDER BY num_songplays DESC, user_id, first_name, last_name))::INTEGER AS place,
       user_id AS entity_id, first_name || ' ' || last_name AS label, num_songplays
FROM top_users
UNION ALL
SELECT 'top_months', (row_number() OVER (ORDER BY num_songplays DESC, month, year))::INTEGER,
       printf('%04d-%02d', year::INTEGER, month::INTEGER), NULL, num_songplays
FROM top_months
UNION ALL
SELECT 'top_artists', (row_number() OVER (ORDER BY num_songplays DESC, artist_id, artist_name))::INTEGER,
       artist_id, artist_name, num_songplays
FROM top_artists
