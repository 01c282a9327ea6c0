WITH neighbours AS (
    SELECT artist, song, lead(artist) OVER in_order AS next_artist, lead(song) OVER in_order AS next_song
    FROM play_events
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
      AND artist IS NOT NULL AND song IS NOT NULL
    WINDOW in_order AS (PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, artist, song)
), counts AS (
    SELECT *, count(*) AS transitions
    FROM neighbours
    WHERE artist <> next_artist OR song <> next_song
    GROUP BY ALL
)
SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY transitions DESC, next_artist, next_song))::INTEGER AS place,
       next_artist, next_song, transitions,
       transitions / sum(transitions) OVER (PARTITION BY artist, song) AS probability
FROM counts
QUALIFY place <= 5
