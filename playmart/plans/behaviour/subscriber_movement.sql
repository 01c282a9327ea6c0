WITH usable AS (
    SELECT * FROM dated_events WHERE userid IS NOT NULL AND moment IS NOT NULL AND level IS NOT NULL
), month_ends AS (
    SELECT DISTINCT ON (m.month_start, userid) m.month_start, userid,
           level = 'paid' AND page IS DISTINCT FROM 'Close Account' AS pays
    FROM (SELECT DISTINCT month_start FROM usable) m JOIN usable u ON u.month_start <= m.month_start
    ORDER BY ts DESC, iteminsession DESC NULLS LAST, level DESC, page DESC NULLS LAST
), moves AS (
    SELECT *, lag(pays, 1, false) OVER (PARTITION BY userid ORDER BY month_start) AS paid FROM month_ends
)
SELECT month_start, count(*) FILTER (pays) AS paying_users,
       count(*) FILTER (pays AND NOT paid) AS gained, count(*) FILTER (paid AND NOT pays) AS lost
FROM moves
GROUP BY month_start
