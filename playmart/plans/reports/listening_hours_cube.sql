SELECT grouping(weekday, hour, level)::INTEGER AS rolled_up, weekday, hour, level, count(*) AS plays,
       count(DISTINCT userid) AS listeners, coalesce(sum(length), 0) AS seconds
FROM (
    SELECT *, dayofweek(moment)::INTEGER AS weekday, hour(moment)::INTEGER AS hour
    FROM play_events
    WHERE moment IS NOT NULL
)
GROUP BY CUBE (weekday, hour, level)
HAVING plays > 0
