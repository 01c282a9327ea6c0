-- One build over both logs, followed by one erasure.
-- with staged_events = all_events
WITH closed AS (
    SELECT DISTINCT userid FROM all_events WHERE page = 'Close Account' AND userid IS NOT NULL
), levels AS (
    SELECT DISTINCT ON (userid, ts) userid, ts, level FROM all_events
    WHERE ts IS NOT NULL AND level IS NOT NULL
    ORDER BY iteminsession DESC NULLS LAST, level DESC
), built AS (
    SELECT 'staging_events' AS table_name, userid FROM all_events
    UNION ALL SELECT 'users', user_id::BIGINT FROM star_users
    UNION ALL SELECT DISTINCT 'current_users', userid FROM all_events
              WHERE userid IS NOT NULL AND firstname IS NOT NULL AND lastname IS NOT NULL AND ts IS NOT NULL
    UNION ALL SELECT 'level_history', userid FROM levels WHERE userid IS NOT NULL
              QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
), erased AS (
    SELECT *, 1 AS one FROM built ANTI JOIN closed USING (userid)
    UNION ALL SELECT 'songplays', if(userid IS NULL, user_id, NULL), 1
              FROM star_songplays LEFT JOIN closed ON user_id = userid
    UNION ALL SELECT 'closed_accounts', userid, 1 FROM closed
)
SELECT table_name, count(one) AS row_count, count(DISTINCT userid) AS user_count,
       count(one) - count(userid) AS anonymous_rows,
       if(table_name = 'closed_accounts', count(one), 0) AS closed_rows
FROM (SELECT unnest(['staging_events', 'songplays', 'users', 'current_users', 'level_history',
                     'closed_accounts']) AS table_name)
LEFT JOIN erased USING (table_name)
GROUP BY table_name
