WITH moments AS (
    SELECT DISTINCT userid, ts, page FROM staged_events WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT u.userid, u.ts AS upgrade_ts, count(a.ts) AS adverts, max(a.ts) AS last_advert_ts
FROM moments u
LEFT JOIN moments a
       ON a.page = 'Advert' AND a.userid = u.userid AND u.ts::HUGEINT - a.ts BETWEEN 0 AND 1800000
WHERE u.page = 'Submit Upgrade'
GROUP BY ALL
