-- with staged_events = delivered_events
SELECT utc_day AS event_date, count(*) FILTER ((delay > 48) IS NOT TRUE) AS on_time,
       count(*) FILTER (delay > 48) AS late, max(delay) AS max_delay_hours
FROM (SELECT utc_day, (epoch_us(delivered_at) - epoch_us(moment)) / 3600000000 AS delay FROM dated_events)
GROUP BY utc_day
