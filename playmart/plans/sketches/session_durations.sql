-- The sorted durations whose quantiles are estimated.
SELECT month_start, list(duration ORDER BY duration) AS durations
FROM (
    SELECT arg_min_null(month_start, ts) AS month_start, max(ts)::HUGEINT - min(ts) AS duration
    FROM dated_events
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid, sessionid
)
WHERE month_start IS NOT NULL
GROUP BY month_start
