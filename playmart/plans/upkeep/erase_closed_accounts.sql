-- Without the generated id.
SELECT start_time, if(erased, NULL, user_id) AS user_id, level, song_id, artist_id,
       if(erased, NULL, session_id) AS session_id, if(erased, NULL, location) AS location,
       if(erased, NULL, user_agent) AS user_agent, erased
FROM (
    SELECT *, EXISTS (SELECT 1 FROM staged_events WHERE userid = user_id AND page = 'Close Account') AS erased
    FROM star_songplays
)
