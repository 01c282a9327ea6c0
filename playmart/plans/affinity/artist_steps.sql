-- The graph behind the flow rank; `target` is null after a session's last play.
SELECT source, target, count(*) AS weight
FROM (
    SELECT artist AS source, lead(artist) OVER in_order AS target
    FROM play_events
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL
    WINDOW in_order AS (PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, artist)
)
GROUP BY source, target
