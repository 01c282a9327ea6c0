SELECT date_trunc('hour', moment) AS hour_start, level, count(*) AS plays,
       count(DISTINCT userid) AS listeners, coalesce(sum(length), 0) AS seconds
FROM play_events
WHERE moment IS NOT NULL
GROUP BY ALL
