WITH numbered AS (
    SELECT * FROM staged_events WHERE sessionid IS NOT NULL AND iteminsession >= 0
), steps AS (
    SELECT sessionid, min(ts) < lag(min(ts)) OVER (PARTITION BY sessionid ORDER BY iteminsession) AS is_back
    FROM numbered
    WHERE ts IS NOT NULL
    GROUP BY sessionid, iteminsession
), audited AS (
    SELECT sessionid, count(*) AS events,
           max(iteminsession) - count(DISTINCT iteminsession) + 1 AS missing_items,
           count(*) - count(DISTINCT iteminsession) AS repeated_items,
           (SELECT count(*) FROM steps s WHERE s.sessionid = n.sessionid AND is_back) AS backward_steps,
           count(DISTINCT userid) AS user_count
    FROM numbered n
    GROUP BY sessionid
)
SELECT * FROM audited WHERE missing_items + repeated_items + backward_steps > 0 OR user_count > 1
