WITH days AS (
    SELECT utc_day AS event_date, count(*) AS requests, count(*) FILTER (status >= 400) AS errors,
           count(DISTINCT userid) FILTER (status >= 400) AS affected_users
    FROM dated_events
    WHERE moment IS NOT NULL AND status IS NOT NULL
    GROUP BY utc_day
)
SELECT *, errors / requests AS error_rate,
       sum(errors) OVER week / sum(requests) OVER week AS baseline_rate,
       (errors * sum(requests) OVER week > 3 * requests * sum(errors) OVER week) IS TRUE AS is_spike
FROM days
WINDOW week AS (ORDER BY event_date - DATE '1970-01-01' RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
