WITH paused AS (
    SELECT userid, ts, page, ts::HUGEINT - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS begins
    FROM staged_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY userid ORDER BY ts) AS visit_no FROM paused
)
SELECT userid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays
FROM numbered
GROUP BY userid, visit_no
