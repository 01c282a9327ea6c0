WITH spans AS (
    SELECT utc_day, ts, ts + floor(length)::BIGINT * 1000 AS end_ts
    FROM play_events
    WHERE moment IS NOT NULL AND length BETWEEN 1 AND 86400
), instants AS (
    SELECT i.utc_day, i.ts, i.starts, count(*) AS running
    FROM (SELECT utc_day, ts, count(*) AS starts FROM spans GROUP BY ALL) i
    JOIN spans s ON s.ts <= i.ts AND i.ts < s.end_ts
    GROUP BY ALL
)
SELECT utc_day AS play_date, sum(starts)::BIGINT AS plays, max(running) AS peak_plays,
       first(ts ORDER BY running DESC, ts) AS peak_ts
FROM instants
GROUP BY utc_day
