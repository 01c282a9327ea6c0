SELECT song_id, title, artist_id, year, try_cast(round(duration::DOUBLE) AS DECIMAL(18, 0)) AS duration
FROM song_rows
WHERE fits
