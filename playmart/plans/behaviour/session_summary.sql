SELECT userid, sessionid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT [rtrim(artist, ' '), rtrim(song, ' ')])
           FILTER (page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL) AS distinct_tracks,
       coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS seconds,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM staged_events
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
