SELECT * REPLACE (rtrim(artist, ' ') AS artist, rtrim(song, ' ') AS song)
FROM dated_events
WHERE page = 'NextSong'
