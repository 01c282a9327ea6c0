WITH loose AS (
    SELECT regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g') AS loose_artist,
           regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g') AS loose_song,
           min(song_id) AS loose_song_id
    FROM catalog_tracks
    GROUP BY ALL
)
SELECT artist, song, count(*) AS plays, count(DISTINCT userid) AS listeners, loose_song_id
FROM play_events
ANTI JOIN catalog_tracks USING (artist, song)
LEFT JOIN loose ON loose_artist = regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
               AND loose_song = regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g')
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL
