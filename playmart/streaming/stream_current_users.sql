SELECT userid,
       first(level ORDER BY ts DESC, iteminsession DESC NULLS LAST, level DESC)
           FILTER (level IS NOT NULL) AS level,
       count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM staged_events
WHERE userid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid
