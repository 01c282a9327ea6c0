-- The rows offered to the fact; `fits` says whether they meet its rules.
SELECT start_time, userid AS user_id,
       level, song_id, artist_id, sessionid AS session_id, location, useragent AS user_agent,
       p.artist, p.song, p AS event, c.artist IS NOT NULL AS matched,
       greatest(0, strlen(level), strlen(song_id), strlen(artist_id), strlen(location),
                strlen(useragent)) <= 256 AS fits
FROM play_events p LEFT JOIN catalog_tracks c ON p.artist = c.artist AND p.song = c.song
