SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude,
       (strlen(artist_id) <= 256 AND strlen(artist_name) <= 256
        AND coalesce(strlen(artist_location), 0) <= 256
        AND greatest(0, abs(artist_latitude), abs(artist_longitude)) < 1e18) IS TRUE AS fits
FROM staged_songs
