-- with staged_events = all_events
SELECT utc_day AS play_date, level, count(*) AS plays, count(DISTINCT userid) AS listeners,
       coalesce(sum(length), 0) AS seconds,
       max(max(batch_no)) OVER (PARTITION BY utc_day) = 2 AS rewritten
FROM play_events
WHERE moment IS NOT NULL
GROUP BY utc_day, level
