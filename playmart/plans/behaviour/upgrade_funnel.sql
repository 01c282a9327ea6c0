WITH free AS (
    SELECT userid, min(ts) AS t1, arg_min_null(month_start, ts) AS start_month
    FROM play_events
    WHERE level = 'free' AND userid IS NOT NULL AND ts IS NOT NULL
    GROUP BY userid
), offered AS (
    SELECT *, (SELECT min(ts) FROM staged_events e
               WHERE e.userid = f.userid AND page = 'Upgrade' AND ts >= t1) AS t2
    FROM free f
), submitted AS (
    SELECT *, (SELECT min(ts) FROM staged_events e
               WHERE e.userid = o.userid AND page = 'Submit Upgrade' AND ts >= t2) AS t3
    FROM offered o
), paid AS (
    SELECT *, (SELECT min(ts) FROM play_events e
               WHERE e.userid = s.userid AND level = 'paid' AND ts >= t3) AS t4
    FROM submitted s
)
SELECT start_month, count(*) AS free_listeners, count(t2) AS saw_offer, count(t3) AS upgraded,
       count(t4) AS played_paid, median(t3::DOUBLE - t1) / 3600000 AS median_hours
FROM paid
WHERE start_month IS NOT NULL
GROUP BY start_month
