-- The exact counts among which the heavy tracks are looked for.
SELECT artist, song, count(*) AS plays
FROM play_events
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
