-- Without the generated id.
-- with staged_events = first_loads
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, event.batch_no
FROM songplay_rows
WHERE fits
