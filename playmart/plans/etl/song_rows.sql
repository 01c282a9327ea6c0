SELECT DISTINCT song_id, title, artist_id, year, duration,
       (strlen(song_id) <= 256 AND strlen(title) <= 256 AND strlen(artist_id) <= 256
        AND year IS NOT NULL AND abs(duration::DOUBLE) < 1e18) IS TRUE AS fits
FROM staged_songs
