-- The events with the UTC moment, day, month and second of `ts`, which are null outside the calendar.
SELECT *, moment::DATE AS utc_day, date_trunc('month', moment)::DATE AS month_start,
       if(moment IS NULL, NULL, epoch_ms(ts // 1000 * 1000)) AS start_time
FROM (
    SELECT *, epoch_ms(if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL)) AS moment
    FROM staged_events
)
