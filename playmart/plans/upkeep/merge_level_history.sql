WITH levels AS (
    SELECT DISTINCT ON (userid, ts) userid, ts, level
    FROM all_events
    WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    ORDER BY iteminsession DESC NULLS LAST, level DESC
), changes AS (
    SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid AS user_id, (row_number() OVER in_time)::INTEGER AS version, level, ts AS valid_from_ts,
       lead(ts) OVER in_time AS valid_to_ts, valid_to_ts IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY userid ORDER BY ts)
